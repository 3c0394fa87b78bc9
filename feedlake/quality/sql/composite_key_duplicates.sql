SELECT l_orderkey, l_linenumber, count(*) AS row_count, count(DISTINCT lineitem) AS distinct_rows
FROM lineitem
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
