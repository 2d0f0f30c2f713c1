WITH readings AS (
    SELECT url, sheet_id, lag(sheet_id) OVER (PARTITION BY url ORDER BY max(read_at), sheet_id) AS previous_sheet_id
    FROM spec_rows GROUP BY url, sheet_id
    QUALIFY previous_sheet_id IS NOT NULL),
stated AS (
    SELECT url, sheet_id AS read_in, spec_key, arg_max(spec_value, pos) AS spec_value
    FROM @spec_key_routing JOIN (SELECT DISTINCT url, sheet_id, pos FROM spec_rows) USING (sheet_id, pos)
    GROUP BY ALL)
SELECT url, sheet_id, spec_key, previous_sheet_id,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    old_value, new_value
FROM (SELECT *, spec_value AS old_value FROM readings JOIN stated USING (url) WHERE read_in = previous_sheet_id)
FULL JOIN (SELECT *, spec_value AS new_value FROM readings JOIN stated USING (url) WHERE read_in = sheet_id)
    USING (url, sheet_id, previous_sheet_id, spec_key)
WHERE old_value IS DISTINCT FROM new_value
