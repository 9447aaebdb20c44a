-- Each page's oldest distinct revision (smallest ts, then revid), sha1 NULL kept, and its number of revisions.
WITH r AS (SELECT DISTINCT page_id, revid, ts, sha1 FROM revisions),
n AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY ts, revid) AS k,
             count(*) OVER (PARTITION BY page_id) AS n_revisions FROM r)
SELECT page_id, revid, ts, sha1, n_revisions FROM n WHERE k = 1
