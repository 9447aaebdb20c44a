-- Mean and 99% seeded bootstrap interval of the change in watchers and visiting watchers.
WITH src AS (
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
), long AS (SELECT pageid AS k, 'watchers' AS metric, watchers_change::DOUBLE AS x FROM src
  UNION ALL SELECT pageid AS k, 'visitingwatchers' AS metric, visiting_change::DOUBLE AS x FROM src),
idx AS (SELECT k, row_number() OVER (ORDER BY k) - 1 AS i FROM (SELECT DISTINCT pageid AS k FROM src)),
n AS (SELECT count(*) AS n FROM idx),
draws AS (SELECT b, ('0x' || substr(md5('42:' || b || ':' || i), 1, 8))::BIGINT % (SELECT n FROM n) AS j
          FROM range(1000) t(b), range((SELECT n FROM n)) u(i)),
reps AS (SELECT long.metric, draws.b, avg(long.x) AS m
         FROM draws JOIN idx ON idx.i = draws.j JOIN long ON long.k = idx.k
         GROUP BY long.metric, draws.b HAVING count(long.x) > 0),
ranked AS (SELECT metric, m, row_number() OVER (PARTITION BY metric ORDER BY m) - 1 AS pos,
                  count(*) OVER (PARTITION BY metric) AS bn FROM reps),
bounds AS (SELECT metric, max(CASE WHEN pos = floor(bn * 0.005) THEN m END) AS lo,
                  max(CASE WHEN pos = floor(bn * 0.995) THEN m END) AS hi FROM ranked GROUP BY metric),
stats AS (SELECT metric, count(x) AS n_pages, avg(x) AS mean FROM long GROUP BY metric)
SELECT metric AS measure, n_pages, mean, lo, hi, printf('%.3f [%.3f-%.3f]', mean, lo, hi) AS label
FROM stats JOIN bounds USING (metric)
