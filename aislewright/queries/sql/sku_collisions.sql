SELECT upper(sku) AS sku, count(*) AS n_urls, min(url) AS first_url, min(price) AS min_price, max(price) AS max_price
FROM @typed_catalogue
WHERE sku IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
