-- Latest distinct revision at or before 00:00 of first_date - 14 days, first_date and first_date + 14 days.
WITH pages AS (SELECT DISTINCT pageid, strptime(first_date, '%Y_%m_%d')::DATE AS d FROM listed_pages),
probes AS (SELECT pageid, CAST(d + INTERVAL (o) DAY AS TIMESTAMP) AS probe_time
           FROM pages, (VALUES (-14), (0), (14)) v(o)),
r AS (SELECT DISTINCT page_id, revid, ts FROM revisions),
best AS (SELECT p.pageid, p.probe_time, max((r.ts, r.revid)) AS b
         FROM probes p JOIN r ON r.page_id = p.pageid AND r.ts <= p.probe_time GROUP BY p.pageid, p.probe_time)
SELECT p.pageid, p.probe_time, best.b[2] AS revid, best.b[1] AS ts
FROM probes p LEFT JOIN best USING (pageid, probe_time)
