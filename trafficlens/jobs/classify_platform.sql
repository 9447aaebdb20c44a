-- Platform of every distinct referring host, by ordered suffix rules.
WITH r AS (SELECT DISTINCT referer FROM pageview_requests WHERE referer IS NOT NULL),
h AS (SELECT referer,
             nullif(regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1), '') AS host
      FROM r),
hosts AS (SELECT DISTINCT host FROM h
          WHERE host IS NOT NULL AND NOT regexp_matches(referer, '\s') AND regexp_matches(host, '^[A-Za-z0-9.\-\[\]:]+$'))
SELECT host,
       CASE WHEN ends_with(host, 'facebook.com') THEN 'Facebook'
            WHEN ends_with(host, 'youtube.com') OR host = 'youtu.be' THEN 'YouTube'
            WHEN ends_with(host, 'reddit.com') THEN 'Reddit'
            WHEN ends_with(host, 'twitter.com') OR host = 't.co' THEN 'Twitter'
            WHEN ends_with(host, 'tiktok.com') THEN 'TikTok' END AS platform
FROM hosts
