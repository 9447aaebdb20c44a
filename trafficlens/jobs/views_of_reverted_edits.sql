-- Readers' views of a page while content was shown that an identity revert (radius 15) undid.
WITH r AS (SELECT DISTINCT page_id, revid, ts, sha1 FROM revisions),
n AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY revid) AS k FROM r),
p AS (SELECT *, lag(k) OVER (PARTITION BY page_id, sha1 ORDER BY revid) AS prev_k FROM n),
s AS (SELECT a.page_id, a.revid, a.k - a.prev_k - 1 AS n_undone, b.ts AS shown_from, a.ts AS shown_to
      FROM p a JOIN n b ON b.page_id = a.page_id AND b.k = a.prev_k + 1
      WHERE a.sha1 IS NOT NULL AND a.k - a.prev_k BETWEEN 2 AND 16),
h AS (SELECT page_id, CAST(make_date(year, month, day) AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS t, view_count
      FROM pageview_hourly WHERE project = 'en.wikipedia' AND namespace_id = 0 AND agent_type = 'user'),
v AS (SELECT s.page_id, s.revid, sum(view_count * epoch(least(shown_to, t + INTERVAL 1 HOUR) - greatest(shown_from, t)) / 3600) AS views
      FROM s JOIN h ON h.page_id = s.page_id AND t < shown_to AND t + INTERVAL 1 HOUR > shown_from AND shown_to > shown_from GROUP BY ALL),
l AS (SELECT DISTINCT pageid, CAST(strptime(first_date, '%Y_%m_%d') AS TIMESTAMP) AS listed_at FROM listed_pages)
SELECT s.page_id, s.revid, n_undone, shown_from, shown_to, coalesce(views, 0)::DOUBLE AS views,
       CASE WHEN shown_to < l.listed_at THEN 'before' WHEN l.listed_at IS NOT NULL THEN 'after' END AS phase
FROM s LEFT JOIN v USING (page_id, revid) LEFT JOIN l ON l.pageid = s.page_id
