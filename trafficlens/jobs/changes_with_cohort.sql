-- Change events with their page's first listing date, none dropped.
WITH c AS (SELECT page_id, meta_dt AS log_timestamp, meta_id AS event_id, page_restrictions
           FROM restriction_changes
           WHERE database = 'enwiki' AND (year > 2026 OR (year = 2026 AND month >= 3))),
l AS (SELECT DISTINCT pageid, first_date FROM listed_pages)
SELECT c.page_id, c.log_timestamp, c.event_id, c.page_restrictions, l.first_date
FROM c LEFT JOIN l ON l.pageid = c.page_id
