SELECT grouping(brand_key) = 1 AS is_total, coalesce(brand_key, 'ALL') AS brand, count(*) AS n_products,
    count(price) AS with_price, count(description) AS with_description, count(images[1]) AS with_images,
    count(length_m + width_m + thickness_m) AS with_dimensions, count(volume_m3) AS with_volume,
    count(weight_kg) AS with_weight, count(product_type) AS with_type, count(material) AS with_material
FROM (SELECT *, coalesce(lower(brand), 'N/A') AS brand_key FROM @typed_catalogue)
GROUP BY ROLLUP (brand_key)
