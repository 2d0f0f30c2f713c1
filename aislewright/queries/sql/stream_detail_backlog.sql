SELECT run_id, link, first_seen_at, first_extracted_at,
    (epoch_us(first_extracted_at) - epoch_us(first_seen_at)) / 1e6 AS wait_seconds,
    CASE
        WHEN first_extracted_at IS NULL THEN 'open'
        WHEN first_seen_at IS NULL THEN 'unlisted'
        WHEN wait_seconds > 3600 THEN 'slow'
        ELSE 'done'
    END AS status
FROM (SELECT run_id, link, min(seen_at) AS first_seen_at FROM listing_records GROUP BY ALL)
FULL JOIN (SELECT run_id, link, min(extracted_at) AS first_extracted_at FROM detail_records GROUP BY ALL)
    USING (run_id, link)
