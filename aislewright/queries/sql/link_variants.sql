SELECT rtrim(split_part(split_part(link, '?', 1), '#', 1), '/') AS plain_link, count(*) AS spellings,
    count(*) FILTER (link IN (SELECT url FROM products)) AS stored,
    count(*) FILTER (link IN (SELECT link FROM listing_records)) AS listed
FROM (SELECT link FROM listing_records UNION SELECT url FROM products)
GROUP BY plain_link
HAVING count(*) > 1
