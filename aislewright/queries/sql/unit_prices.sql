SELECT url, unit, product_type, amount, CAST(price AS DOUBLE) / amount AS unit_price,
    unit = 'm3' AND volume_source IN ('calculated', 'density') AS derived
FROM (
    SELECT *, unnest(['kg', 'm', 'm2', 'm3', 'piece']) AS unit,
        unnest([weight_kg, length_m, coverage_m2, volume_m3, pieces]) AS amount
    FROM @typed_catalogue)
WHERE price IS NOT NULL AND amount > 0
