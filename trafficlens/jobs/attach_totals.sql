-- Kept English referral groups with the page's total views (NULL when none).
WITH refs AS (
  SELECT make_date(year, month, day) AS date, normalized_host_project AS lang, page_id, access_method, referer,
         nullif(regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1), '') AS host
  FROM pageview_requests
  WHERE is_pageview AND normalized_host_project_class = 'wikipedia' AND normalized_host_project IN ('en')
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
                WHERE namespace_id = 0 AND agent_type = 'user' GROUP BY date, lang, page_id)
SELECT k.date, k.source, k.lang, k.page_id, k.sviews_desktop, k.sviews_mobile, t.total_views
FROM kept k LEFT JOIN totals t ON t.date = k.date AND t.lang = k.lang AND t.page_id = k.page_id
