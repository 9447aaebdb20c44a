-- Hours from 00:00 of each listed page's first day to its next edit, identity revert and protection.
WITH pages AS (SELECT DISTINCT pageid, strptime(first_date, '%Y_%m_%d')::DATE AS first_date FROM listed_pages),
r AS (SELECT DISTINCT page_id, revid, ts, sha1 FROM revisions),
n AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY revid) AS k FROM r),
s AS (SELECT *, k - lag(k) OVER (PARTITION BY page_id, sha1 ORDER BY revid) AS gap FROM n),
e AS (SELECT pageid, min(ts) AS edited, min(ts) FILTER (sha1 IS NOT NULL AND gap BETWEEN 2 AND 16) AS reverted
      FROM s JOIN pages ON page_id = pageid AND ts >= first_date GROUP BY pageid),
c AS (SELECT pageid, min(CAST(replace(meta_dt, 'Z', '') AS TIMESTAMP)) AS protected
      FROM restriction_changes JOIN pages ON page_id = pageid AND CAST(meta_dt[:10] AS DATE) > first_date
      WHERE database = 'enwiki' AND regexp_matches(page_restrictions, ':\s*"[^"]') GROUP BY pageid)
SELECT pageid, first_date, date_diff('microsecond', first_date::TIMESTAMP, edited) / 3.6e9 AS hours_to_edit,
       date_diff('microsecond', first_date::TIMESTAMP, reverted) / 3.6e9 AS hours_to_revert,
       date_diff('microsecond', first_date::TIMESTAMP, protected) / 3.6e9 AS hours_to_protection
FROM pages LEFT JOIN e USING (pageid) LEFT JOIN c USING (pageid)
