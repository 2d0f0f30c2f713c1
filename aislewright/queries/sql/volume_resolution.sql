WITH claims AS (
    SELECT sheet_id, pos, cubic_metres AS volume, 'spec' AS source FROM @volume_to_cubic_metres WHERE status <> 'error'
    UNION ALL
    SELECT sheet_id, pos, number * 0.0006, 'density'
    FROM @spec_numbers JOIN (SELECT DISTINCT sheet_id, pos, product_name FROM spec_rows) USING (sheet_id, pos)
    WHERE target = 'volume_kg' AND status = 'ok' AND regexp_matches(
        lower(product_name), 'sand|gravel|aggregate|ballast|stone|cobble|pebble|topsoil|chippings|bulk bag')),
settled AS (
    SELECT sheet_id,
        list_reduce(list({'volume': volume, 'source': source} ORDER BY pos),
            lambda held, later: if(later.source = 'spec' OR held.volume IS NULL, later, held)) AS claim
    FROM claims GROUP BY sheet_id)
SELECT sheet_id,
    coalesce(claim.volume, if(length_m > 0 AND width_m > 0 AND thickness_m > 0, length_m * width_m * thickness_m, NULL))
        AS volume_m3,
    CASE WHEN claim.volume IS NOT NULL THEN claim.source WHEN volume_m3 IS NOT NULL THEN 'calculated' END AS volume_source
FROM @metric_dimensions LEFT JOIN settled USING (sheet_id)
