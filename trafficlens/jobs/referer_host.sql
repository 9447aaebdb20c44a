-- Host of every distinct referer: the authority of an absolute URL without user part or port; NULL
-- when the text is not such a URL (white space, characters a URL may not hold, empty host).
WITH r AS (SELECT DISTINCT referer FROM pageview_requests WHERE referer IS NOT NULL),
h AS (SELECT referer,
             nullif(regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1), '') AS host
      FROM r)
SELECT referer,
       CASE WHEN regexp_matches(referer, '\s') OR NOT regexp_matches(host, '^[A-Za-z0-9.\-\[\]:]+$') THEN NULL
            ELSE host END AS host
FROM h
