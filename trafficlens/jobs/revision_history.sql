-- Each listed page's window revisions as a list ordered by revid; NULL without a lower bound.
WITH pages AS (SELECT DISTINCT pageid, strptime(first_date, '%Y_%m_%d')::DATE AS first_date FROM listed_pages),
r AS (SELECT DISTINCT page_id, revid, ts, sha1 FROM revisions),
lo AS (SELECT p.pageid, max((r.ts, r.revid))[2] AS b FROM pages p JOIN r ON r.page_id = p.pageid
       AND r.ts <= CAST(p.first_date - INTERVAL 14 DAY AS TIMESTAMP) GROUP BY p.pageid),
hi AS (SELECT p.pageid, max((r.ts, r.revid))[2] AS b FROM pages p JOIN r ON r.page_id = p.pageid
       AND r.ts <= CAST(p.first_date + INTERVAL 14 DAY AS TIMESTAMP) GROUP BY p.pageid),
h AS (SELECT p.pageid, list({'revid': r.revid, 'ts': r.ts, 'sha1': r.sha1} ORDER BY r.revid) AS history
      FROM pages p JOIN lo USING (pageid) JOIN hi USING (pageid)
      JOIN r ON r.page_id = p.pageid AND r.revid BETWEEN lo.b AND hi.b GROUP BY p.pageid)
SELECT p.pageid, h.history, len(h.history)::INT AS n_revisions FROM pages p LEFT JOIN h USING (pageid)
