SELECT word, count(*) AS n_products, sum(weight_kg * volume_m3) / sum(weight_kg * weight_kg) AS m3_per_kg,
    m3_per_kg / 0.0006 AS ratio_to_default
FROM (
    SELECT *,
        list_filter(
            ['sand', 'gravel', 'aggregate', 'ballast', 'stone', 'cobble', 'pebble', 'topsoil', 'chippings', 'bulk bag'],
            lambda candidate: contains(lower(name), candidate))[1] AS word
    FROM @typed_catalogue
    WHERE volume_source = 'spec' AND volume_m3 > 0 AND weight_kg > 0)
WHERE word IS NOT NULL
GROUP BY word
