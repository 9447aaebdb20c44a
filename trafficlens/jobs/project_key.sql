-- Project key of each language in the request log with its number of hourly rows.
WITH langs AS (SELECT DISTINCT normalized_host_project AS lang FROM pageview_requests
               WHERE normalized_host_project IS NOT NULL)
SELECT l.lang, l.lang || '.wikipedia' AS project,
       (SELECT count(*) FROM pageview_hourly h WHERE h.project = l.lang || '.wikipedia') AS hourly_rows
FROM langs l
