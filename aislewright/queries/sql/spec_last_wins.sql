WITH texts AS (
    SELECT sheet_id,
        nullif(last(spec_value ORDER BY pos) FILTER (target = 'pieces'), 'N/A') AS pieces_in_pack,
        nullif(last(spec_value ORDER BY pos) FILTER (target IN ('weight', 'volume_kg')), 'N/A') AS weight_text,
        nullif(last(spec_value ORDER BY pos) FILTER (target = 'type'), 'N/A') AS product_type,
        nullif(last(spec_value ORDER BY pos) FILTER (target = 'material'), 'N/A') AS material
    FROM @spec_key_routing GROUP BY sheet_id),
areas AS (
    SELECT sheet_id, last(square_metres ORDER BY pos) AS coverage_m2
    FROM @area_to_square_metres WHERE status <> 'error' GROUP BY sheet_id)
SELECT *
FROM (SELECT DISTINCT sheet_id FROM spec_rows) LEFT JOIN texts USING (sheet_id) LEFT JOIN areas USING (sheet_id)
