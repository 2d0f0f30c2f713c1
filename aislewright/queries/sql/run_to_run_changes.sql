WITH runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY started_at, run_id) AS previous_run_id FROM crawl_runs),
newer AS (SELECT run_id, category_url, link, previous_run_id FROM runs JOIN listing_records USING (run_id)),
older AS (
    SELECT runs.run_id, category_url, link, previous_run_id
    FROM runs JOIN listing_records ON listing_records.run_id = previous_run_id)
SELECT *, 'added' AS change_kind FROM (FROM newer EXCEPT FROM older) SEMI JOIN older USING (run_id, category_url)
UNION ALL
SELECT *, 'dropped' FROM (FROM older EXCEPT FROM newer) SEMI JOIN newer USING (run_id, category_url)
