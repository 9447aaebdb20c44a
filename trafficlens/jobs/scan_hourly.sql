-- Hourly rows of the request log's most recent partition day.
WITH latest AS (SELECT max(make_date(year, month, day)) AS d FROM pageview_requests)
SELECT project, page_id, page_title, access_method, agent_type, namespace_id, view_count, year, month, day, hour
FROM pageview_hourly
WHERE make_date(year, month, day) = (SELECT d FROM latest)
