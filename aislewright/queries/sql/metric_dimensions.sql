WITH settled AS (
    SELECT sheet_id, target,
        list_reduce(list({'is_metric': is_metric, 'metres': metres} ORDER BY pos),
            lambda held, later: if(later.is_metric OR held.metres IS NULL, later, held)).metres AS metres
    FROM @length_to_metres lengths JOIN @spec_key_routing routed USING (sheet_id, pos, target)
    WHERE status <> 'error'
    GROUP BY sheet_id, target)
SELECT sheet_id,
    max(metres) FILTER (target = 'length') AS length_m,
    max(metres) FILTER (target = 'width') AS width_m,
    max(metres) FILTER (target = 'thickness') AS thickness_m
FROM (SELECT DISTINCT sheet_id FROM spec_rows) LEFT JOIN settled USING (sheet_id)
GROUP BY sheet_id
