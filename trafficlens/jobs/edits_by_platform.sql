-- Change in edits and reverts of pages first reported from each platform.
WITH f AS (SELECT report_date AS date, string_split(line, chr(9)) AS f FROM report_lines WHERE lang = 'en'),
rows AS (SELECT date, f[1] AS source, CAST(CAST(f[2] AS DOUBLE) AS BIGINT) AS pageid, CAST(CAST(f[3] AS DOUBLE) AS BIGINT) AS sviews
         FROM f WHERE f[1] <> 'source'),
pages AS (SELECT pageid, min(date) AS first_date FROM rows GROUP BY pageid),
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
        FROM s GROUP BY pageid),
c AS (SELECT pageid, first_date, ea - eb AS edits, ra - rb AS reverts FROM pages JOIN agg USING (pageid)
      WHERE nulls = 0 AND CAST(first_date + INTERVAL 14 DAY AS TIMESTAMP) <= (SELECT max(ts) FROM revisions)),
d AS (SELECT pageid, date AS first_date, source, sum(sviews) AS sviews FROM rows GROUP BY ALL)
SELECT s.source, count(c.pageid) AS n_pages, coalesce(sum(d.sviews) FILTER (c.pageid IS NOT NULL), 0)::BIGINT AS sviews,
       avg(edits) AS edits_change, avg(reverts) AS reverts_change
FROM (SELECT DISTINCT source FROM rows) s LEFT JOIN (d JOIN c USING (pageid, first_date)) ON d.source = s.source
GROUP BY s.source
