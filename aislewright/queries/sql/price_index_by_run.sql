WITH runs AS (SELECT *, lag(run_id) OVER (ORDER BY started_at, run_id) AS previous_run_id FROM crawl_runs),
prices AS (
    SELECT run_id, link, last(price_inc_vat ORDER BY extracted_at, detail_id) AS price
    FROM detail_records WHERE isfinite(price_inc_vat) AND price_inc_vat > 0 GROUP BY ALL),
homes AS (SELECT link, first(dept_id ORDER BY seen_at, listing_id) AS dept_id FROM listing_records GROUP BY link),
ratios AS (
    SELECT runs.run_id, homes.dept_id, newer.price / older.price AS ratio
    FROM runs JOIN prices newer USING (run_id)
    JOIN prices older ON older.run_id = previous_run_id AND older.link = newer.link
    LEFT JOIN homes ON homes.link = newer.link),
steps AS (
    SELECT runs.run_id, started_at, scopes.dept_id,
        count(ratio) FILTER (ratio BETWEEN 0.1 AND 10) AS n_matched,
        count(ratio) FILTER (ratio NOT BETWEEN 0.1 AND 10) AS n_outliers,
        coalesce(exp(avg(ln(if(ratio BETWEEN 0.1 AND 10, ratio, NULL)))), 1) AS price_ratio
    FROM runs JOIN (SELECT dept_id FROM homes UNION SELECT NULL) scopes ON true
    LEFT JOIN ratios ON ratios.run_id = runs.run_id AND (scopes.dept_id IS NULL OR ratios.dept_id = scopes.dept_id)
    GROUP BY ALL)
SELECT * EXCLUDE (started_at),
    100 * product(price_ratio) OVER (PARTITION BY dept_id ORDER BY started_at, run_id) AS price_index
FROM steps
