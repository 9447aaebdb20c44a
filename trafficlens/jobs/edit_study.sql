-- Mean and 99% seeded bootstrap interval of the four per-page edit and revert counts.
WITH src AS (
WITH pages AS (SELECT DISTINCT pageid, strptime(first_date, '%Y_%m_%d')::DATE AS first_date FROM listed_pages),
r AS (SELECT DISTINCT page_id, revid, ts, sha1 FROM revisions),
lo AS (SELECT p.pageid, max((r.ts, r.revid))[2] AS b FROM pages p JOIN r ON r.page_id = p.pageid
       AND r.ts <= CAST(p.first_date - INTERVAL 14 DAY AS TIMESTAMP) GROUP BY p.pageid),
hi AS (SELECT p.pageid, max((r.ts, r.revid))[2] AS b FROM pages p JOIN r ON r.page_id = p.pageid
       AND r.ts <= CAST(p.first_date + INTERVAL 14 DAY AS TIMESTAMP) GROUP BY p.pageid),
w AS (SELECT p.pageid, p.first_date, r.revid, r.ts, r.sha1,
             r.ts < CAST(p.first_date AS TIMESTAMP) AS before
      FROM pages p JOIN lo USING (pageid) JOIN hi USING (pageid)
      JOIN r ON r.page_id = p.pageid AND r.revid BETWEEN lo.b AND hi.b),
n AS (SELECT *, row_number() OVER (PARTITION BY pageid, before ORDER BY revid) AS k FROM w),
s AS (SELECT *, lag(k) OVER (PARTITION BY pageid, before, sha1 ORDER BY revid) AS prev_k FROM n),
agg AS (SELECT pageid, count_if(before) AS eb, count_if(NOT before) AS ea,
               count_if(before AND sha1 IS NOT NULL AND k - prev_k BETWEEN 2 AND 16) AS rb,
               count_if(NOT before AND sha1 IS NOT NULL AND k - prev_k BETWEEN 2 AND 16) AS ra,
               count_if(sha1 IS NULL) AS nulls
        FROM s GROUP BY pageid)
SELECT p.pageid, p.first_date,
       CASE WHEN nulls = 0 THEN eb END AS edits_before, CASE WHEN nulls = 0 THEN ea END AS edits_after,
       CASE WHEN nulls = 0 THEN rb END AS reverts_before, CASE WHEN nulls = 0 THEN ra END AS reverts_after
FROM pages p LEFT JOIN agg USING (pageid)
), long AS (SELECT pageid AS k, 'edits_before' AS metric, edits_before::DOUBLE AS x FROM src
  UNION ALL SELECT pageid AS k, 'edits_after' AS metric, edits_after::DOUBLE AS x FROM src
  UNION ALL SELECT pageid AS k, 'reverts_before' AS metric, reverts_before::DOUBLE AS x FROM src
  UNION ALL SELECT pageid AS k, 'reverts_after' AS metric, reverts_after::DOUBLE AS x FROM src),
idx AS (SELECT k, row_number() OVER (ORDER BY k) - 1 AS i FROM (SELECT DISTINCT pageid AS k FROM src)),
n AS (SELECT count(*) AS n FROM idx),
draws AS (SELECT b, ('0x' || substr(md5('42:' || b || ':' || i), 1, 8))::BIGINT % (SELECT n FROM n) AS j
          FROM range(1000) t(b), range((SELECT n FROM n)) u(i)),
reps AS (SELECT long.metric, draws.b, avg(long.x) AS m
         FROM draws JOIN idx ON idx.i = draws.j JOIN long ON long.k = idx.k
         GROUP BY long.metric, draws.b HAVING count(long.x) > 0),
ranked AS (SELECT metric, m, row_number() OVER (PARTITION BY metric ORDER BY m) - 1 AS pos,
                  count(*) OVER (PARTITION BY metric) AS bn FROM reps),
bounds AS (SELECT metric, max(CASE WHEN pos = floor(bn * 0.005) THEN m END) AS lo,
                  max(CASE WHEN pos = floor(bn * 0.995) THEN m END) AS hi FROM ranked GROUP BY metric),
stats AS (SELECT metric, count(x) AS n_pages, avg(x) AS mean FROM long GROUP BY metric)
SELECT metric AS metric, n_pages, mean, lo, hi, printf('%.3f [%.3f-%.3f]', mean, lo, hi) AS label
FROM stats JOIN bounds USING (metric)
