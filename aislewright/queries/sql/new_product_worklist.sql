SELECT link, listing_id, run_id, category_url, seen_at, name, sku, count(*) OVER (PARTITION BY link) AS sightings
FROM (SELECT DISTINCT * FROM listing_records)
WHERE link NOT IN (SELECT url FROM products)
QUALIFY row_number() OVER (PARTITION BY link ORDER BY seen_at, listing_id) = 1
