-- English wiki change events from arrival partition 2026-03 on.
SELECT page_id, meta_dt AS log_timestamp, meta_id AS event_id, page_restrictions
FROM restriction_changes
WHERE database = 'enwiki' AND (year > 2026 OR (year = 2026 AND month >= 3))
