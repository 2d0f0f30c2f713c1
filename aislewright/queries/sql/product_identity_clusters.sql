WITH RECURSIVE catalogue AS @typed_catalogue,
marks AS (
    SELECT url, 'sku' AS kind, upper(sku) AS mark FROM catalogue
    UNION ALL
    SELECT * FROM (SELECT url, 'image', unnest(images) AS mark FROM catalogue) WHERE mark NOT ILIKE '%placeholder%'),
links AS (SELECT DISTINCT a.url AS src, b.url AS dst FROM marks a JOIN marks b USING (kind, mark)),
reach (url, other) AS (
    SELECT url, url FROM catalogue
    UNION
    SELECT url, dst FROM reach JOIN links ON src = other)
SELECT url, min(other) AS cluster_url, count(*) AS cluster_size FROM reach GROUP BY url
