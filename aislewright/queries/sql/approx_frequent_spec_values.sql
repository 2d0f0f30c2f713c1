SELECT spec_key, spec_value, count(*) AS approx_rows
FROM @spec_key_routing
GROUP BY spec_key, spec_value
QUALIFY count(*) >= 0.005 * sum(count(*)) OVER ()
