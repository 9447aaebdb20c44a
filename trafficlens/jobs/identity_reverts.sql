-- Revisions that restore the checksum of the revision 2..16 places back in the page's revid order.
WITH r AS (SELECT DISTINCT page_id, revid, ts, sha1 FROM revisions),
n AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY revid) AS k FROM r),
s AS (SELECT *, lag(k) OVER w AS prev_k, lag(revid) OVER w AS prev_revid
      FROM n WINDOW w AS (PARTITION BY page_id, sha1 ORDER BY revid))
SELECT page_id, revid,
       coalesce(sha1 IS NOT NULL AND k - prev_k BETWEEN 2 AND 16, false) AS is_revert,
       CASE WHEN sha1 IS NOT NULL AND k - prev_k BETWEEN 2 AND 16 THEN prev_revid END AS reverted_to
FROM s
