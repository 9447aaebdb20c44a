-- Newest entry of every (language, page) over all valid page-metadata responses.
WITH ok AS (
  SELECT response_id, lang, fetched_at,
         from_json(body, '{"query": {"pages": [{"pageid": "BIGINT", "title": "VARCHAR", "watchers": "BIGINT",
                                                 "visitingwatchers": "BIGINT", "missing": "JSON"}]}}') AS j
  FROM page_info_responses WHERE json_valid(body)
), e AS (SELECT response_id, lang, fetched_at, unnest(j.query.pages) AS p FROM ok WHERE j.query.pages IS NOT NULL),
newest AS (SELECT lang, p.pageid AS page_id, arg_max_null({'p': p, 'fetched_at': fetched_at}, (fetched_at, response_id)) AS x
           FROM e GROUP BY lang, p.pageid)
SELECT lang, page_id,
       CASE WHEN x.p.missing IS NULL THEN x.p.title END AS title,
       CASE WHEN x.p.missing IS NULL THEN x.p.watchers END AS watchers,
       CASE WHEN x.p.missing IS NULL THEN x.p.visitingwatchers END AS visitingwatchers,
       x.p.missing IS NOT NULL AS missing, x.fetched_at AS fetched_at
FROM newest
