SELECT sheet_id, pos, spec_value, status,
    number * CASE WHEN spec_value ILIKE '%mm2%' THEN 0.000001 WHEN spec_value ILIKE '%cm2%' THEN 0.0001 ELSE 1 END
        AS square_metres
FROM @spec_numbers
WHERE target = 'coverage'
