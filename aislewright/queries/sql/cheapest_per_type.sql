SELECT product_type, unit,
    CAST(row_number() OVER (PARTITION BY product_type, unit ORDER BY round(unit_price, 6), url) AS INTEGER) AS place,
    url, name, brand, unit_price, count(*) OVER (PARTITION BY product_type, unit) AS offers
FROM @unit_prices JOIN (SELECT url, name, brand FROM @typed_catalogue) USING (url)
WHERE product_type IS NOT NULL
QUALIFY place <= 3
