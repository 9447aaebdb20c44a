-- Hourly rows that count toward an English article's total views.
SELECT project, page_id, page_title, access_method, agent_type, namespace_id, view_count, year, month, day, hour
FROM pageview_hourly
WHERE namespace_id = 0 AND agent_type = 'user' AND project IN ('en.wikipedia')
