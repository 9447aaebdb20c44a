-- The wikitext page and edit summary of every stored report file.
WITH f AS (SELECT lang, report_date AS date, line_id, string_split(line, chr(9)) AS f FROM report_lines),
report AS (
  SELECT lang, date, line_id, f[1] AS source, CAST(TRY_CAST(f[2] AS DOUBLE) AS BIGINT) AS page_id,
         coalesce(CAST(TRY_CAST(f[3] AS DOUBLE) AS BIGINT), 0) AS sviews,
         coalesce(CAST(TRY_CAST(f[4] AS DOUBLE) AS BIGINT), 0) AS sviewsyesterday,
         CAST(TRY_CAST(f[5] AS DOUBLE) AS BIGINT) AS total_views,
         coalesce(CAST(TRY_CAST(f[6] AS DOUBLE) AS BIGINT), 0) AS watchers,
         coalesce(CAST(TRY_CAST(f[7] AS DOUBLE) AS BIGINT), 0) AS visitingwatchers,
         CASE WHEN f[8] = '' OR f[8] IS NULL THEN '--'
              WHEN starts_with(f[8], '"') THEN replace(f[8][2:-2], '""', '"') ELSE f[8] END AS page_title
  FROM f WHERE f[1] <> 'source'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, lang ORDER BY sviews DESC, source, page_id, line_id)::INT AS rank,
         CASE WHEN sviewsyesterday = 0 THEN '< 500' ELSE sviewsyesterday::VARCHAR END AS yesterday_text,
         coalesce(total_views::VARCHAR, '') AS total_text,
         CASE WHEN watchers = 0 THEN '< 30' ELSE watchers::VARCHAR END AS watchers_text,
         CASE WHEN visitingwatchers = 0 THEN '< 30' ELSE visitingwatchers::VARCHAR END AS visiting_text
  FROM report),
rendered AS (
  SELECT *, '|-' || chr(10) || '|' || rank || chr(10) || '|' || source || chr(10) ||
            '|[[w:' || page_title || '|' || page_title || ']]' || chr(10) || '|' || sviews || chr(10) ||
            '|' || yesterday_text || chr(10) || '|' || total_text || chr(10) || '|' || watchers_text || chr(10) ||
            '|' || visiting_text || chr(10) AS row_text
  FROM ranked),
keys AS (SELECT DISTINCT report_date AS date, lang FROM report_lines),
bodies AS (SELECT date, lang, count(*) AS n, string_agg(row_text, '' ORDER BY rank) AS body FROM rendered GROUP BY date, lang)
SELECT k.date, k.lang, coalesce(b.n, 0) AS n_rows,
       '== Top articles by platform traffic on ' || strftime(k.date, '%Y-%m-%d') || ' ==' || chr(10) ||
       'Last updated on ~~~~~' || chr(10) || chr(10) ||
       '{| class="wikitable sortable"' || chr(10) || '!Rank' || chr(10) || '!Platform' || chr(10) ||
       '!Article' || chr(10) || '!Platform traffic ' || strftime(k.date, '%m-%d') || chr(10) ||
       '!Platform traffic ' || strftime(k.date - INTERVAL 1 DAY, '%m-%d') || chr(10) ||
       '!All traffic ' || strftime(k.date, '%m-%d') || chr(10) || '!Watchers' || chr(10) ||
       '!Visiting watchers' || chr(10) || coalesce(b.body, '') || '|}' AS doc,
       'Platform traffic report for ' || strftime(k.date, '%Y-%m-%d') AS summary
FROM keys k LEFT JOIN bodies b USING (date, lang)
