SELECT detail_id, run_id, link, price_inc_vat, unnest(range(18)) AS place,
    unnest(['name', 'price_inc_vat', 'all_images', 'region', 'sku', 'supplier', 'brand', 'quantity', 'pieces_in_pack',
        'coverage_m2', 'volume_m3', 'product_length_m', 'product_width', 'product_thickness', 'product_weight_kg',
        'product_type', 'material', 'description']) AS field_name,
    unnest([name, NULL, all_images, region, sku, supplier, brand, quantity, pieces_in_pack,
        coverage_m2, volume_m3, product_length_m, product_width, product_thickness, product_weight_kg,
        product_type, material, description]) AS text
FROM (SELECT DISTINCT * FROM detail_records)
