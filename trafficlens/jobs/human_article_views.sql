-- Human article views of English articles from an external referer, all partitions.
SELECT dt, referer, normalized_host_project AS project, normalized_host_project_class AS project_class,
       page_id, access_method, is_pageview, namespace_id, agent_type, referer_class, year, month, day
FROM pageview_requests
WHERE is_pageview AND normalized_host_project_class = 'wikipedia' AND normalized_host_project IN ('en')
  AND namespace_id = 0 AND agent_type = 'user' AND referer_class = 'external'
