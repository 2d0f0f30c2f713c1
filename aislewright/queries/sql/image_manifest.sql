SELECT image_url, count(*) AS n_products, count(*) FILTER (image_url = main_image) AS main_for, min(url) AS first_url
FROM (
    SELECT url, unnest(real_images) AS image_url, real_images[1] AS main_image
    FROM (
        SELECT url, list_filter(images, lambda image: image NOT ILIKE '%placeholder%') AS real_images
        FROM @typed_catalogue))
GROUP BY image_url
