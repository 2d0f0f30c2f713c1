SELECT sheet_id, pos, spec_value, status,
    number * CASE
        WHEN spec_value ILIKE '%ml%' THEN 0.000001
        WHEN regexp_matches(spec_value, '(?i)ltr|liter|litre') THEN 0.001
        ELSE 1
    END AS cubic_metres
FROM @spec_numbers
WHERE target = 'volume'
