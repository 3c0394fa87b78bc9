SELECT contract_name, rule_name, row_key
FROM (
    SELECT 'orders' AS contract_name, o_orderkey AS row_key,
        unnest(['not_null', 'accepted_values', 'relationship']) AS rule_name,
        unnest([
            o_orderdate IS NULL,
            o_orderstatus NOT IN ('F', 'O', 'P'),
            o_custkey IS NOT NULL AND NOT EXISTS (FROM customer WHERE c_custkey = o_custkey)
        ]) AS broken
    FROM orders
    UNION ALL
    SELECT 'customers', c_custkey,
        unnest(['not_null', 'range', 'relationship']),
        unnest([
            c_name IS NULL,
            c_acctbal < 0 OR isnan(c_acctbal),
            c_nationkey IS NOT NULL AND NOT EXISTS (FROM nation WHERE n_nationkey = c_nationkey)
        ])
    FROM customer
)
WHERE broken
