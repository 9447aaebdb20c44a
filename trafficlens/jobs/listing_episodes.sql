-- Runs of consecutive days in the stored reports of a page's language.
WITH f AS (SELECT lang, report_date AS date, string_split(line, chr(9)) AS f FROM report_lines),
r AS (SELECT lang, date, f[1] AS source, CAST(CAST(f[2] AS DOUBLE) AS BIGINT) AS page_id,
             CAST(CAST(f[3] AS DOUBLE) AS BIGINT) AS sviews FROM f WHERE f[1] <> 'source'),
k AS (SELECT *, date - CAST(dense_rank() OVER (PARTITION BY lang, page_id ORDER BY date) AS INTEGER) AS run FROM r),
s AS (SELECT lang, page_id, run, date, sum(sviews) AS n FROM k GROUP BY ALL),
p AS (SELECT lang, page_id, run, date AS peak_date FROM s
      QUALIFY row_number() OVER (PARTITION BY lang, page_id, run ORDER BY n DESC, date) = 1),
e AS (SELECT lang, page_id, run, min(date) AS start_date, max(date) AS end_date,
             count(DISTINCT source) AS n_sources, sum(sviews) AS sviews FROM k GROUP BY ALL)
SELECT lang, page_id, start_date, end_date, end_date - start_date + 1 AS days, n_sources, sviews, peak_date,
       start_date - lag(end_date) OVER (PARTITION BY lang, page_id ORDER BY start_date) - 1 AS days_away
FROM e JOIN p USING (lang, page_id, run)
