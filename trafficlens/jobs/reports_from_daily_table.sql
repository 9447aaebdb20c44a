-- Reports of every day and language of the stored daily table.
WITH daily AS (SELECT DISTINCT make_date(year, month, day) AS date, source, lang, page_id, sviews_desktop, sviews_mobile, total_views
               FROM daily_traffic),
f AS (SELECT date, lang, source, page_id, sviews_desktop + sviews_mobile AS sviews, total_views
           FROM daily WHERE sviews_desktop + sviews_mobile > 500),
dod AS (SELECT a.date, a.lang, a.source, a.page_id, a.sviews, coalesce(b.sviews, 0) AS sviewsyesterday, a.total_views
        FROM f a LEFT JOIN f b ON b.date = a.date - INTERVAL 1 DAY AND b.lang = a.lang AND b.source = a.source
         AND b.page_id = a.page_id),
ok AS (SELECT response_id, lang, fetched_at,
              from_json(body, '{"query": {"pages": [{"pageid": "BIGINT", "title": "VARCHAR", "watchers": "BIGINT",
                                                      "visitingwatchers": "BIGINT", "missing": "JSON"}]}}') AS j
       FROM page_info_responses WHERE json_valid(body)),
e AS (SELECT response_id, lang, fetched_at, unnest(j.query.pages) AS p FROM ok WHERE j.query.pages IS NOT NULL),
ent AS (SELECT d.date, d.lang, d.page_id, arg_max_null(e.p, (e.fetched_at, e.response_id)) AS p
        FROM (SELECT DISTINCT date, lang, page_id FROM dod) d
        JOIN e ON e.lang = d.lang AND e.p.pageid = d.page_id AND e.fetched_at < CAST(d.date + INTERVAL 2 DAY AS TIMESTAMP)
        GROUP BY d.date, d.lang, d.page_id),
report AS (
  SELECT dod.date, dod.lang, dod.source, dod.page_id, dod.sviews, dod.sviewsyesterday, dod.total_views,
         CASE WHEN ent.p IS NULL OR ent.p.missing IS NOT NULL THEN 0 ELSE coalesce(ent.p.watchers, 0) END AS watchers,
         CASE WHEN ent.p IS NULL OR ent.p.missing IS NOT NULL THEN 0 ELSE coalesce(ent.p.visitingwatchers, 0) END
           AS visitingwatchers,
         CASE WHEN ent.p IS NULL OR ent.p.missing IS NOT NULL THEN '--' ELSE coalesce(ent.p.title, '--') END AS page_title
  FROM dod LEFT JOIN ent USING (date, lang, page_id))
SELECT date, lang, source, page_id, sviews, sviewsyesterday, total_views, watchers, visitingwatchers, page_title FROM report
