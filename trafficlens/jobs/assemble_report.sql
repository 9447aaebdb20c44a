-- One wikitext document per partition day and language of the request log.
WITH refs AS (
  SELECT make_date(year, month, day) AS date, normalized_host_project AS lang, page_id, access_method, referer,
         nullif(regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1), '') AS host
  FROM pageview_requests
  WHERE is_pageview AND normalized_host_project_class = 'wikipedia' AND normalized_host_project IS NOT NULL
    AND namespace_id = 0 AND agent_type = 'user' AND referer_class = 'external'
    AND (contains(referer, 'reddit.com') OR contains(referer, 'tiktok') OR contains(referer, 'facebook.com')
         OR contains(referer, 't.co/') OR contains(referer, 'twitter.com') OR contains(referer, 'youtu'))
), classified AS (
  SELECT date, lang, page_id, access_method,
         CASE WHEN regexp_matches(referer, '\s') OR NOT regexp_matches(host, '^[A-Za-z0-9.\-\[\]:]+$') THEN NULL
              WHEN ends_with(host, 'facebook.com') THEN 'Facebook'
              WHEN ends_with(host, 'youtube.com') OR host = 'youtu.be' THEN 'YouTube'
              WHEN ends_with(host, 'reddit.com') THEN 'Reddit'
              WHEN ends_with(host, 'twitter.com') OR host = 't.co' THEN 'Twitter'
              WHEN ends_with(host, 'tiktok.com') THEN 'TikTok' END AS source
  FROM refs
), counts AS (
  SELECT date, source, lang, page_id, count_if(access_method = 'desktop') AS sviews_desktop,
         count_if(access_method = 'mobile web') AS sviews_mobile, count(*) AS n_requests
  FROM classified WHERE source IS NOT NULL GROUP BY date, source, lang, page_id
), kept AS (SELECT * FROM counts WHERE n_requests > 100), pages AS (SELECT DISTINCT date, lang, page_id FROM kept),
hfp AS (SELECT p.date, p.lang, p.page_id, h.hour, h.access_method, h.agent_type, h.namespace_id, h.view_count
        FROM pageview_hourly h JOIN pages p ON make_date(h.year, h.month, h.day) = p.date
         AND h.page_id = p.page_id AND h.project = p.lang || '.wikipedia'), totals AS (SELECT date, lang, page_id, sum(view_count)::BIGINT AS total_views FROM hfp
                WHERE namespace_id = 0 AND agent_type = 'user' GROUP BY date, lang, page_id), daily AS (
  SELECT k.date, k.source, k.lang, k.page_id, k.sviews_desktop, k.sviews_mobile, t.total_views
  FROM kept k LEFT JOIN totals t ON t.date = k.date AND t.lang = k.lang AND t.page_id = k.page_id), f AS (SELECT date, lang, source, page_id, sviews_desktop + sviews_mobile AS sviews, total_views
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
  FROM dod LEFT JOIN ent USING (date, lang, page_id)), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, lang ORDER BY sviews DESC, source, page_id)::INT AS rank,
         CASE WHEN sviewsyesterday = 0 THEN '< 500' ELSE sviewsyesterday::VARCHAR END AS yesterday_text,
         coalesce(total_views::VARCHAR, '') AS total_text,
         CASE WHEN watchers = 0 THEN '< 30' ELSE watchers::VARCHAR END AS watchers_text,
         CASE WHEN visitingwatchers = 0 THEN '< 30' ELSE visitingwatchers::VARCHAR END AS visiting_text
  FROM report),
rendered AS (
  SELECT *, '|-' || chr(10) || '|' || rank || chr(10) || '|' || source || chr(10) ||
            '|[[w:' || page_title || '|' || page_title || ']]' || chr(10) || '|' || sviews || chr(10) ||
            '|' || yesterday_text || chr(10) || '|' || total_text || chr(10) || '|' || watchers_text || chr(10) ||
            '|' || visiting_text || chr(10) AS row_text
  FROM ranked),
keys AS (SELECT DISTINCT make_date(year, month, day) AS date, normalized_host_project AS lang FROM pageview_requests
         WHERE normalized_host_project IS NOT NULL),
bodies AS (SELECT date, lang, count(*) AS n, string_agg(row_text, '' ORDER BY rank) AS body FROM rendered GROUP BY date, lang)
SELECT k.date, k.lang, coalesce(b.n, 0) AS n_rows,
       '== Top articles by platform traffic on ' || strftime(k.date, '%Y-%m-%d') || ' ==' || chr(10) ||
       'Last updated on ~~~~~' || chr(10) || chr(10) ||
       '{| class="wikitable sortable"' || chr(10) || '!Rank' || chr(10) || '!Platform' || chr(10) ||
       '!Article' || chr(10) || '!Platform traffic ' || strftime(k.date, '%m-%d') || chr(10) ||
       '!Platform traffic ' || strftime(k.date - INTERVAL 1 DAY, '%m-%d') || chr(10) ||
       '!All traffic ' || strftime(k.date, '%m-%d') || chr(10) || '!Watchers' || chr(10) ||
       '!Visiting watchers' || chr(10) || coalesce(b.body, '') || '|}' AS doc
FROM keys k LEFT JOIN bodies b USING (date, lang)
