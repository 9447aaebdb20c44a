-- Watchers of each listed page at listing, now (newest English entry; 0 when hidden or absent), and the change.
WITH ok AS (
  SELECT response_id, lang, fetched_at,
         from_json(body, '{"query": {"pages": [{"pageid": "BIGINT", "watchers": "BIGINT",
                                                 "visitingwatchers": "BIGINT", "missing": "JSON"}]}}') AS j
  FROM page_info_responses WHERE json_valid(body) AND lang = 'en'
), e AS (SELECT response_id, fetched_at, unnest(j.query.pages) AS p FROM ok WHERE j.query.pages IS NOT NULL),
newest AS (SELECT p.pageid AS pageid, arg_max_null(p, (fetched_at, response_id)) AS p FROM e GROUP BY p.pageid),
l AS (SELECT pageid, any_value(watchers) AS w, any_value(visitingwatchers) AS v FROM listed_pages GROUP BY pageid)
SELECT l.pageid,
       l.w AS watchers_then,
       CASE WHEN n.p.missing IS NULL THEN coalesce(n.p.watchers, 0) ELSE 0 END AS watchers_now,
       CASE WHEN n.p.missing IS NULL THEN coalesce(n.p.watchers, 0) ELSE 0 END - l.w AS watchers_change,
       l.v AS visiting_then,
       CASE WHEN n.p.missing IS NULL THEN coalesce(n.p.visitingwatchers, 0) ELSE 0 END AS visiting_now,
       CASE WHEN n.p.missing IS NULL THEN coalesce(n.p.visitingwatchers, 0) ELSE 0 END - l.v AS visiting_change
FROM l LEFT JOIN newest n USING (pageid)
