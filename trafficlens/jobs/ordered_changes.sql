-- The first 100000 English wiki change events by page, event time text and event id.
WITH c AS (SELECT page_id, meta_dt AS log_timestamp, meta_id AS event_id, page_restrictions
           FROM restriction_changes
           WHERE database = 'enwiki' AND (year > 2026 OR (year = 2026 AND month >= 3)))
SELECT row_number() OVER (ORDER BY page_id, log_timestamp, event_id) AS pos, page_id, log_timestamp, event_id,
       page_restrictions
FROM c ORDER BY page_id, log_timestamp, event_id LIMIT 100000
