-- Listing-date and event-time texts with the calendar day each denotes.
SELECT DISTINCT 'first_date' AS source, first_date AS text, try_strptime(first_date, '%Y_%m_%d')::DATE AS day
FROM listed_pages
UNION ALL
SELECT DISTINCT 'meta_dt', meta_dt, try_strptime(substr(meta_dt, 1, 10), '%Y-%m-%d')::DATE FROM restriction_changes
