WITH readings AS (
    SELECT 'length' AS measure, spec_value, metres AS read_value FROM @length_to_metres
    UNION ALL SELECT 'volume', spec_value, cubic_metres FROM @volume_to_cubic_metres
    UNION ALL SELECT 'area', spec_value, square_metres FROM @area_to_square_metres),
units (measure, spellings, factor) AS (VALUES
    ('length', 'mm', 1e-3), ('length', 'cm', 1e-2), ('length', 'm|metres', 1), ('length', 'inch|"', 0.0254),
    ('length', 'ft', 0.3048), ('volume', 'ml|cm3', 1e-6), ('volume', 'l|ltr|liter|litre|litres', 1e-3),
    ('volume', 'm3', 1), ('area', 'mm2', 1e-6), ('area', 'cm2', 1e-4), ('area', 'm2|sq m', 1))
SELECT measure, spec_value, read_value, true_value, count(*) AS n_rows
FROM (
    SELECT *,
        factor * try_cast(regexp_extract(translate(lower(spec_value), '²³,', '23'),
            '^([0-9]+(\.[0-9]+)?)[\s\v\x85\pZ]*(' || spellings || ')$', 1) AS DOUBLE) AS true_value
    FROM readings JOIN units USING (measure))
WHERE true_value IS NOT NULL AND (read_value IS NULL OR abs(read_value - true_value) > 1e-6 * true_value)
GROUP BY ALL
