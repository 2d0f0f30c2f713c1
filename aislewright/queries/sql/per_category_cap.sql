SELECT listing_id, run_id, category_url,
    CAST(row_number() OVER (PARTITION BY run_id, category_url ORDER BY seen_at, listing_id) AS INTEGER) AS seq,
    link, link IN (SELECT url FROM products) AS already_stored
FROM (SELECT DISTINCT * FROM listing_records)
QUALIFY seq <= 10
