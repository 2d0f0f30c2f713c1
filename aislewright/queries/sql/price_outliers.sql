SELECT url, product_type, price, CAST(middle AS DOUBLE) AS median_price, type_size,
    CAST(price AS DOUBLE) / median_price AS ratio, if(price > middle, 'high', 'low') AS side
FROM (
    SELECT *, median(CAST(price AS DECIMAL(24, 5))) OVER same_type AS middle, count(*) OVER same_type AS type_size
    FROM @typed_catalogue
    WHERE price IS NOT NULL AND product_type IS NOT NULL
    WINDOW same_type AS (PARTITION BY product_type))
WHERE type_size >= 3 AND (price > middle * 10 OR price < middle * 0.1)
