-- Request-log rows of the most recent partition day, host fields renamed.
WITH latest AS (SELECT max(make_date(year, month, day)) AS d FROM pageview_requests)
SELECT dt, referer, normalized_host_project AS project, normalized_host_project_class AS project_class,
       page_id, access_method, is_pageview, namespace_id, agent_type, referer_class, year, month, day
FROM pageview_requests
WHERE make_date(year, month, day) = (SELECT d FROM latest)
