SELECT detail_id, link, CAST(count(*) FILTER (verdict = 'extracted') AS INTEGER) AS extracted_count,
    coalesce(list(field_name ORDER BY place) FILTER (verdict = 'extracted'), []) AS extracted_fields,
    coalesce(list(field_name ORDER BY place) FILTER (verdict = 'missing'), []) AS missing_fields
FROM (
    SELECT *,
        CASE
            WHEN text = 'N/A' THEN 'missing'
            WHEN field_name = 'price_inc_vat' AND price_inc_vat = 0 THEN 'zero'
            WHEN text = '0.0' AND field_name IN (
                'coverage_m2', 'volume_m3', 'product_length_m', 'product_width', 'product_thickness') THEN 'zero'
            ELSE 'extracted'
        END AS verdict
    FROM @detail_fields)
GROUP BY detail_id, link
