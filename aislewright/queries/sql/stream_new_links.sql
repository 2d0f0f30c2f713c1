SELECT DISTINCT ON (link) link, listing_id, run_id, seen_at, name, sku
FROM listing_records
WHERE link NOT IN (SELECT url FROM products)
ORDER BY listing_id
