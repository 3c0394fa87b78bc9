-- Each finished run with its place in its feed and the number of empty runs in a row up to it.
SELECT *, place - coalesce(max(place) FILTER (records_ingested <> 0) OVER so_far, 0) AS empty_so_far
FROM (
    SELECT *, row_number() OVER (PARTITION BY pipeline_name ORDER BY started_at, run_id) AS place,
        count(*) OVER (PARTITION BY pipeline_name) AS feed_runs
    FROM finished_runs
)
WINDOW so_far AS (PARTITION BY pipeline_name ORDER BY place)
