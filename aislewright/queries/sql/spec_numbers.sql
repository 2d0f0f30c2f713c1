SELECT *, if(status = 'ok', try_cast(digits AS DOUBLE), NULL) AS number
FROM (
    SELECT *, regexp_replace(spec_value, '[^0-9.⁰¹²³⁴⁵⁶⁷⁸⁹]', '', 'g') AS digits,
        CASE
            WHEN digits = '' THEN 'missing'
            WHEN regexp_full_match(digits, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN 'ok'
            ELSE 'error'
        END AS status
    FROM @spec_key_routing)
