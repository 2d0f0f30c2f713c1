WITH readings AS (
    SELECT link, extracted_at, arg_max(price_inc_vat, detail_id) AS price
    FROM detail_records WHERE isfinite(price_inc_vat) AND price_inc_vat > 0 GROUP BY ALL),
numbered AS (
    SELECT *, CAST(sum(CAST(changed AS INTEGER)) OVER (PARTITION BY link ORDER BY extracted_at) AS INTEGER) AS period_no
    FROM (
        SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY link ORDER BY extracted_at) AS changed
        FROM readings))
SELECT link, period_no, price, min(extracted_at) AS valid_from, lead(min(extracted_at)) OVER periods AS valid_to,
    count(*) AS readings, lag(price) OVER periods AS previous_price
FROM numbered
GROUP BY link, period_no, price
WINDOW periods AS (PARTITION BY link ORDER BY period_no)
