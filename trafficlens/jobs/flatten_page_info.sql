-- Page entries of every valid stored page-metadata response.
WITH ok AS (
  SELECT response_id, lang, fetched_at,
         from_json(body, '{"query": {"pages": [{"pageid": "BIGINT", "title": "VARCHAR", "watchers": "BIGINT",
                                                 "visitingwatchers": "BIGINT", "missing": "JSON"}]}}') AS j
  FROM page_info_responses WHERE json_valid(body)
), pages AS (SELECT response_id, lang, fetched_at, unnest(j.query.pages) AS p FROM ok WHERE j.query.pages IS NOT NULL)
SELECT response_id, lang, fetched_at, p.pageid AS page_id, p.title, p.watchers, p.visitingwatchers,
       p.missing IS NOT NULL AS missing
FROM pages
