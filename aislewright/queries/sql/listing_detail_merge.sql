SELECT run_id, link, listing_id, detail_id,
    if(detail.name = 'N/A', listing.name, detail.name) AS name,
    if(detail.sku = 'N/A', listing.sku, detail.sku) AS sku,
    if(detail.supplier = 'N/A', listing.supplier, detail.supplier) AS supplier,
    price_inc_vat, all_images,
    if(detail.region = 'UK (Default)' AND run.region IS NOT NULL, run.region, detail.region) AS region,
    brand, quantity, pieces_in_pack, coverage_m2, volume_m3, product_length_m, product_width, product_thickness,
    product_weight_kg, product_type, material, description
FROM (SELECT DISTINCT ON (run_id, link) * FROM listing_records ORDER BY seen_at, listing_id) listing
JOIN (SELECT DISTINCT ON (run_id, link) * FROM detail_records ORDER BY extracted_at, detail_id) detail
    USING (run_id, link)
LEFT JOIN crawl_runs run USING (run_id)
