-- Lower-case hosts of human article views that don't count as social referrals.
WITH q AS (SELECT *, nullif(regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1), '') AS h
           FROM pageview_requests
           WHERE is_pageview AND normalized_host_project_class = 'wikipedia' AND namespace_id = 0
             AND agent_type = 'user' AND referer_class = 'external'),
c AS (SELECT *, (regexp_matches(h, '(facebook|youtube|reddit|twitter|tiktok)\.com$') OR h IN ('youtu.be', 't.co'))
                AND regexp_matches(referer, 'reddit\.com|tiktok|facebook\.com|t\.co/|twitter\.com|youtu') AS counted
      FROM q WHERE NOT regexp_matches(referer, '\s') AND regexp_matches(h, '^[A-Za-z0-9.\-\[\]:]+$')),
g AS (SELECT lower(h) AS host, count(*) AS n_requests,
             count(DISTINCT CASE WHEN page_id IS NOT NULL THEN normalized_host_project || ' ' || page_id END) AS n_pages,
             min(make_date(year, month, day)) AS first_day, max(make_date(year, month, day)) AS last_day
      FROM c WHERE NOT counted GROUP BY ALL)
SELECT *, CASE WHEN ends_with(host, 'facebook.com') THEN 'Facebook'
               WHEN ends_with(host, 'youtube.com') OR host = 'youtu.be' THEN 'YouTube'
               WHEN ends_with(host, 'reddit.com') THEN 'Reddit'
               WHEN ends_with(host, 'twitter.com') OR host = 't.co' THEN 'Twitter'
               WHEN ends_with(host, 'tiktok.com') THEN 'TikTok' END AS near_miss
FROM g
