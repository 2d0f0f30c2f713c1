SELECT run_id, field_name, n_records, filled, filled / n_records AS fill_rate,
    lag(filled / n_records) OVER runs AS previous_rate,
    coalesce(4 * filled * lag(n_records) OVER runs < 3 * n_records * lag(filled) OVER runs, false) AS alert
FROM (
    SELECT run_id, field_name, count(*) AS n_records,
        count(*) FILTER (
            if(field_name = 'price_inc_vat', isfinite(price_inc_vat) AND price_inc_vat > 0, text NOT IN ('', 'N/A'))
        ) AS filled
    FROM @detail_fields GROUP BY ALL)
WINDOW runs AS (PARTITION BY field_name ORDER BY run_id)
