-- Classified referral requests per day, platform and language, before the retention threshold.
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
)
SELECT date, source, lang, count(*) AS n_requests, count_if(access_method = 'desktop') AS sviews_desktop,
       count_if(access_method = 'mobile web') AS sviews_mobile, count(DISTINCT page_id) AS n_pages
FROM classified WHERE source IS NOT NULL GROUP BY date, source, lang
