SELECT spec_key, target, count(*) AS n_rows, count(DISTINCT url) AS n_urls, count(DISTINCT spec_value) AS n_values,
    first(spec_value ORDER BY reach DESC, spec_value) AS top_value
FROM (
    SELECT *, count(DISTINCT url) OVER (PARTITION BY spec_key, spec_value) AS reach
    FROM @spec_key_routing JOIN (SELECT DISTINCT url, sheet_id, pos FROM spec_rows) USING (sheet_id, pos)
    WHERE target IN ('unmapped', 'ignored'))
GROUP BY spec_key, target
