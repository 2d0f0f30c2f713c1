WITH tidy AS (
    SELECT url, price,
        nullif(nullif(regexp_replace(COLUMNS(* EXCLUDE (id, url, price)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
            ''), 'N/A'),
        '^([0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)' AS number
    FROM products QUALIFY row_number() OVER (PARTITION BY url ORDER BY id) = 1)
SELECT url, name, sku, brand, product_type, material, description, if(price > 0, price, NULL) AS price,
    try_cast(regexp_extract(product_length_m, number || '$') AS DOUBLE) AS length_m,
    try_cast(regexp_extract(product_width, number || '$') AS DOUBLE) AS width_m,
    try_cast(regexp_extract(product_thickness, number || '$') AS DOUBLE) AS thickness_m,
    try_cast(regexp_extract(coverage_m2, number || '$') AS DOUBLE) AS coverage_m2,
    try_cast(regexp_extract(volume_m3, number) AS DOUBLE) AS volume_m3,
    CASE WHEN regexp_matches(tidy.volume_m3, number) THEN
        CASE
            WHEN tidy.volume_m3 LIKE '%(Calculated)' THEN 'calculated'
            WHEN tidy.volume_m3 LIKE '%(Est. from density)' THEN 'density'
            ELSE 'spec'
        END
    END AS volume_source,
    coalesce(
        try_cast(regexp_extract(lower(replace(product_weight_kg, ',', '')), number || ' *kg$', 1) AS DOUBLE),
        try_cast(regexp_extract(lower(replace(product_weight_kg, ',', '')), number || ' *g$', 1) AS DOUBLE) / 1000,
        try_cast(regexp_extract(lower(replace(product_weight_kg, ',', '')), number || ' *lb$', 1) AS DOUBLE) * 0.45359237
    ) AS weight_kg,
    try_cast(regexp_extract(replace(pieces_in_pack, ',', ''), '^[0-9]{1,9}$') AS INTEGER) AS pieces,
    coalesce(list_filter(string_split(all_images, ', '),
        lambda image, place: image <> '' AND list_position(string_split(all_images, ', '), image) = place), []) AS images
FROM tidy
