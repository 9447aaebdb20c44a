-- Pages of the stored English reports beside the listed pages.
WITH f AS (SELECT report_date, string_split(line, chr(9)) AS f FROM report_lines WHERE lang = 'en'),
r AS (SELECT CAST(CAST(f[2] AS DOUBLE) AS BIGINT) AS page_id, report_date,
             CAST(TRY_CAST(f[6] AS DOUBLE) AS BIGINT) AS w, CAST(TRY_CAST(f[7] AS DOUBLE) AS BIGINT) AS v
      FROM f WHERE f[1] <> 'source'),
d AS (SELECT page_id, report_date, max(w) AS w, max(v) AS v FROM r GROUP BY page_id, report_date
      QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY report_date) = 1),
l AS (SELECT DISTINCT pageid, strptime(first_date, '%Y_%m_%d')::DATE AS first_date, watchers, visitingwatchers
      FROM listed_pages)
SELECT coalesce(page_id, pageid) AS page_id, report_date AS first_date, w AS watchers, v AS visitingwatchers,
       l.first_date AS listed_date,
       CASE WHEN pageid IS NULL THEN 'only reports' WHEN page_id IS NULL THEN 'only listed'
            WHEN report_date = l.first_date AND w IS NOT DISTINCT FROM l.watchers
                 AND v IS NOT DISTINCT FROM l.visitingwatchers THEN 'same' ELSE 'differs' END AS status
FROM d FULL JOIN l ON page_id = pageid
