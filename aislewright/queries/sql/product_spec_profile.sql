SELECT url, sheet_id, read_at, sheets, length_m, width_m, thickness_m, coverage_m2, volume_m3, volume_source,
    pieces_in_pack, weight_text, product_type, material
FROM (
    SELECT url, sheet_id, read_at, count(DISTINCT sheet_id) OVER (PARTITION BY url) AS sheets
    FROM spec_rows
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY read_at DESC, sheet_id DESC) = 1)
JOIN @metric_dimensions USING (sheet_id)
JOIN @spec_last_wins USING (sheet_id)
JOIN @volume_resolution USING (sheet_id)
