-- Platforms that follow those where an episode of attention starts.
WITH f AS (SELECT lang, report_date AS date, string_split(line, chr(9)) AS f FROM report_lines),
r AS (SELECT lang, date, f[1] AS source, CAST(CAST(f[2] AS DOUBLE) AS BIGINT) AS page_id,
             CAST(CAST(f[3] AS DOUBLE) AS BIGINT) AS sviews FROM f WHERE f[1] <> 'source'),
k AS (SELECT *, date - CAST(dense_rank() OVER (PARTITION BY lang, page_id ORDER BY date) AS INTEGER) AS run FROM r),
s AS (SELECT lang, page_id, run, source, min(date) AS date FROM k GROUP BY ALL),
e AS (SELECT *, min(date) OVER (PARTITION BY lang, page_id, run) AS start FROM s),
n AS (SELECT source, count(*) AS led FROM e WHERE date = start GROUP BY source)
SELECT a.source AS from_source, b.source AS to_source, count(*) AS n_episodes, count(*) / any_value(led) AS share,
       avg(b.date - a.date) AS mean_days
FROM e a JOIN e b ON a.lang = b.lang AND a.page_id = b.page_id AND a.run = b.run AND a.date = a.start AND b.date > b.start
JOIN n ON n.source = a.source GROUP BY a.source, b.source
