-- Revisions whose time falls as the id rises, and revisions without a checksum.
WITH r AS (SELECT DISTINCT page_id, revid, ts, sha1 FROM revisions),
p AS (SELECT *, lag(revid) OVER w AS prev_revid, lag(ts) OVER w AS prev_ts
      FROM r WINDOW w AS (PARTITION BY page_id ORDER BY revid))
SELECT page_id, revid, 'order' AS problem, ts, prev_revid, prev_ts FROM p WHERE ts < prev_ts
UNION ALL
SELECT page_id, revid, 'no_sha1', ts, NULL, NULL FROM r WHERE sha1 IS NULL
