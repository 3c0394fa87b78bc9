WITH checks AS (
    SELECT 'orders' AS contract_name, count(*) AS total, count(*) FILTER (copies > 1) AS repeated,
        unnest(['not_null', 'unique', 'accepted_values', 'relationship']) AS rule_name
    FROM (SELECT count(o_orderkey) OVER (PARTITION BY o_orderkey) AS copies FROM orders)
    UNION ALL
    SELECT 'customers', count(*), count(*) FILTER (copies > 1),
        unnest(['not_null', 'unique', 'range', 'relationship'])
    FROM (SELECT count(c_custkey) OVER (PARTITION BY c_custkey) AS copies FROM customer)
), counted AS (
    SELECT contract_name, rule_name, total,
        if(rule_name = 'unique', repeated, count(row_key)) AS broken
    FROM checks LEFT JOIN contract_violation_rows USING (contract_name, rule_name)
    GROUP BY contract_name, rule_name, total, repeated
)
SELECT contract_name, '1.0' AS contract_version, rule_name,
    if(skipped, NULL, total) AS rows_checked,
    if(skipped, NULL, broken) AS failed_rows,
    CASE WHEN skipped THEN 'skipped' WHEN broken > 0 THEN 'failed' ELSE 'passed' END AS check_status
FROM (
    SELECT *,
        contract_name = 'customers' AND bool_or(contract_name = 'orders' AND broken > 0) OVER ()
            AS skipped
    FROM counted
)
