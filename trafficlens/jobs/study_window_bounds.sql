-- Revision current at 00:00 of first_date -/+ 14 days for each distinct listed page.
WITH pages AS (SELECT DISTINCT pageid, strptime(first_date, '%Y_%m_%d')::DATE AS first_date FROM listed_pages),
r AS (SELECT DISTINCT page_id, revid, ts FROM revisions),
lo AS (SELECT p.pageid, max((r.ts, r.revid)) AS b FROM pages p JOIN r ON r.page_id = p.pageid
       AND r.ts <= CAST(p.first_date - INTERVAL 14 DAY AS TIMESTAMP) GROUP BY p.pageid),
hi AS (SELECT p.pageid, max((r.ts, r.revid)) AS b FROM pages p JOIN r ON r.page_id = p.pageid
       AND r.ts <= CAST(p.first_date + INTERVAL 14 DAY AS TIMESTAMP) GROUP BY p.pageid)
SELECT p.pageid, p.first_date,
       lo.b[2] AS revid_two_weeks_prior, lo.b[1] AS revdate_two_weeks_prior,
       hi.b[2] AS revid_two_weeks_later, hi.b[1] AS revdate_two_weeks_later
FROM pages p LEFT JOIN lo USING (pageid) LEFT JOIN hi USING (pageid)
