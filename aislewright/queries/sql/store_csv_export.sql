SELECT CAST(price AS DOUBLE) AS price,
    nullif(nullif(COLUMNS(* EXCLUDE (id, price, select_task, material_unit)), ''), 'N/A')
FROM products
QUALIFY row_number() OVER (PARTITION BY url ORDER BY id) = 1
