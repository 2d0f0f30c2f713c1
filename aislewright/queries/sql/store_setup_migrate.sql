SELECT * EXCLUDE (id) FROM products WHERE url NOT IN (SELECT url FROM legacy_products)
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM legacy_products
