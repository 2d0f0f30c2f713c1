SELECT *,
    CASE
        WHEN spec_key LIKE '%volume%' THEN if(spec_value ILIKE '%kg%', 'volume_kg', 'volume')
        WHEN spec_key LIKE '%pieces in pack%' THEN 'pieces'
        WHEN spec_key LIKE '%length%' THEN 'length'
        WHEN spec_key LIKE '%width%' THEN 'width'
        WHEN regexp_matches(spec_key, 'thickness|depth|height')
            THEN if(regexp_matches(spec_key, 'product|\(metric\)'), 'thickness', 'ignored')
        WHEN spec_key LIKE '%weight%' THEN if(regexp_matches(spec_key, 'shipping|package'), 'ignored', 'weight')
        WHEN spec_key LIKE '%product type%' OR spec_key = 'type' THEN 'type'
        WHEN spec_key LIKE '%coverage%' THEN 'coverage'
        WHEN spec_key LIKE '%material%' THEN 'material'
        ELSE 'unmapped'
    END AS target,
    spec_key LIKE '%(metric)%' AS is_metric
FROM (
    SELECT DISTINCT sheet_id, pos,
        lower(regexp_replace(spec_key, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS spec_key,
        regexp_replace(spec_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS spec_value
    FROM spec_rows)
WHERE spec_key IS NOT NULL AND spec_value NOT IN ('', '-')
