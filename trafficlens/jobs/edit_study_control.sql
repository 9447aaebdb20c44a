-- Change in edits and reverts (14 days each side, radius 15) of listed and never-listed pages for each listing day.
WITH listed AS (SELECT DISTINCT pageid, strptime(first_date, '%Y_%m_%d')::DATE AS d FROM listed_pages),
days AS (SELECT DISTINCT d FROM listed),
r AS (SELECT DISTINCT page_id, revid, ts, sha1 FROM revisions),
pages AS (SELECT pageid, d, true AS is_listed FROM listed
          UNION ALL SELECT page_id, d, false FROM (SELECT DISTINCT page_id FROM r), days
          WHERE page_id NOT IN (SELECT pageid FROM listed)),
b AS (SELECT pageid, d, is_listed, max((ts, revid)) FILTER (ts <= d - INTERVAL 14 DAY) AS lo, max((ts, revid)) AS hi
      FROM pages JOIN r ON page_id = pageid AND ts <= d + INTERVAL 14 DAY GROUP BY ALL),
w AS (SELECT pageid, d, is_listed, revid, sha1, ts < d AS before
      FROM b JOIN r ON page_id = pageid AND revid BETWEEN lo[2] AND hi[2]),
n AS (SELECT *, row_number() OVER (PARTITION BY pageid, d, before ORDER BY revid) AS k FROM w),
s AS (SELECT *, coalesce(k - lag(k) OVER (PARTITION BY pageid, d, before, sha1 ORDER BY revid), 0) AS gap FROM n),
c AS (SELECT pageid, d, is_listed, count_if(NOT before) - count_if(before) AS edits,
             count_if(NOT before AND gap BETWEEN 2 AND 16) - count_if(before AND gap BETWEEN 2 AND 16) AS reverts
      FROM s GROUP BY ALL HAVING count_if(sha1 IS NULL) = 0),
m AS (UNPIVOT c ON edits, reverts INTO NAME metric VALUE change),
names AS (SELECT unnest(['edits', 'reverts']) AS metric),
g AS (SELECT d, metric, count_if(is_listed) AS n_listed, count_if(NOT is_listed) AS n_control,
             avg(change) FILTER (is_listed) AS mean_listed, avg(change) FILTER (NOT is_listed) AS mean_control
      FROM days CROSS JOIN names LEFT JOIN m USING (d, metric) GROUP BY ALL),
e AS (SELECT *, mean_listed - mean_control AS effect FROM g)
SELECT strftime(d, '%Y-%m-%d') AS cohort, metric, n_listed, n_control, mean_listed, mean_control, effect FROM e
UNION ALL
SELECT 'all', metric, coalesce(sum(n_listed), 0)::BIGINT,
       (SELECT count(DISTINCT pageid) FROM c WHERE NOT is_listed AND d IN (SELECT d FROM e WHERE effect IS NOT NULL)),
       sum(mean_listed * n_listed) / sum(n_listed), sum(mean_control * n_listed) / sum(n_listed),
       sum(effect * n_listed) / sum(n_listed)
FROM names LEFT JOIN (SELECT * FROM e WHERE effect IS NOT NULL) USING (metric) GROUP BY metric
