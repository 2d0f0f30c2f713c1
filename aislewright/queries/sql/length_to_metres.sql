SELECT sheet_id, pos, target, spec_value, status,
    number * CASE
        WHEN spec_value ILIKE '%mm%' THEN 0.001
        WHEN spec_value ILIKE '%cm%' THEN 0.01
        WHEN spec_value NOT ILIKE '%m%' AND regexp_matches(spec_value, '(?i)"|inch') THEN 0.0254
        ELSE 1
    END AS metres
FROM @spec_numbers
WHERE target IN ('length', 'width', 'thickness')
