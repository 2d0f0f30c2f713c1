WITH accepted AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM detail_records WHERE isfinite(price_inc_vat) AND price_inc_vat > 0)
    QUALIFY coalesce(extracted_at > max(extracted_at) OVER (
        PARTITION BY link ORDER BY detail_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT *, new_price / old_price AS ratio
FROM (
    SELECT detail_id, link, extracted_at, lag(price_inc_vat) OVER (PARTITION BY link ORDER BY detail_id) AS old_price,
        price_inc_vat AS new_price
    FROM accepted)
WHERE new_price <> old_price
