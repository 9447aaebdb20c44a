-- The watcher interval and the protection direction counts as text with three decimals.
WITH ci AS (
WITH v AS (SELECT pageid, any_value(watchers) AS x FROM listed_pages GROUP BY pageid),
idx AS (SELECT row_number() OVER (ORDER BY pageid) - 1 AS i, x FROM v),
n AS (SELECT count(*) AS n FROM idx),
draws AS (SELECT b, i, ('0x' || substr(md5('42:' || b || ':' || i), 1, 8))::BIGINT % (SELECT n FROM n) AS j
          FROM range(1000) t(b), range((SELECT n FROM n)) u(i)),
reps AS (SELECT b, avg(idx.x) AS m FROM draws JOIN idx ON idx.i = draws.j GROUP BY b HAVING count(idx.x) > 0),
ranked AS (SELECT m, row_number() OVER (ORDER BY m) - 1 AS pos, count(*) OVER () AS bn FROM reps)
SELECT (SELECT count(*) FROM v) AS n, (SELECT avg(x) FROM v) AS mean,
       max(CASE WHEN pos = floor(bn * 0.005) THEN m END) AS lo,
       max(CASE WHEN pos = floor(bn * 0.995) THEN m END) AS hi
FROM ranked
), dirs AS (
WITH dump AS (
  SELECT dump_date, line_id, regexp_extract_all(substr(line, 40),
         '\(((?:[^()'']|''(?:[^''\\]|\\.)*'')*)\)', 1) AS tups
  FROM restriction_dump_lines WHERE starts_with(line, 'INSERT INTO `page_restrictions` VALUES ')
), raw AS (
  SELECT dump_date, line_id, generate_subscripts(tups, 1) AS pos, unnest(tups) AS tup FROM dump
), fields AS (
  SELECT dump_date, line_id, pos::INT AS pos, regexp_extract_all(tup, '''(?:[^''\\]|\\.)*''|[^,]+') AS f FROM raw
), tuples AS (
  SELECT dump_date, line_id, pos,
         (CASE WHEN f[1] = 'NULL' THEN NULL WHEN starts_with(f[1], '''') THEN regexp_replace(substr(f[1], 2, length(f[1]) - 2), '\\(.)', '\1', 'g') ELSE f[1] END)::BIGINT AS pr_page, CASE WHEN f[2] = 'NULL' THEN NULL WHEN starts_with(f[2], '''') THEN regexp_replace(substr(f[2], 2, length(f[2]) - 2), '\\(.)', '\1', 'g') ELSE f[2] END AS pr_type, CASE WHEN f[3] = 'NULL' THEN NULL WHEN starts_with(f[3], '''') THEN regexp_replace(substr(f[3], 2, length(f[3]) - 2), '\\(.)', '\1', 'g') ELSE f[3] END AS pr_level,
         (CASE WHEN f[4] = 'NULL' THEN NULL WHEN starts_with(f[4], '''') THEN regexp_replace(substr(f[4], 2, length(f[4]) - 2), '\\(.)', '\1', 'g') ELSE f[4] END)::INT AS pr_cascade, (CASE WHEN f[5] = 'NULL' THEN NULL WHEN starts_with(f[5], '''') THEN regexp_replace(substr(f[5], 2, length(f[5]) - 2), '\\(.)', '\1', 'g') ELSE f[5] END)::BIGINT AS pr_user, CASE WHEN f[6] = 'NULL' THEN NULL WHEN starts_with(f[6], '''') THEN regexp_replace(substr(f[6], 2, length(f[6]) - 2), '\\(.)', '\1', 'g') ELSE f[6] END AS pr_expiry,
         (CASE WHEN f[7] = 'NULL' THEN NULL WHEN starts_with(f[7], '''') THEN regexp_replace(substr(f[7], 2, length(f[7]) - 2), '\\(.)', '\1', 'g') ELSE f[7] END)::BIGINT AS pr_id
  FROM fields
),
listed AS (SELECT pageid, any_value(first_date) AS first_date FROM listed_pages GROUP BY pageid),
unexpired AS (
  SELECT t.dump_date, t.line_id, t.pos, t.pr_page, t.pr_type, t.pr_level, t.pr_expiry, l.first_date
  FROM tuples t JOIN listed l ON l.pageid = t.pr_page
  WHERE t.pr_expiry IS NULL OR t.pr_expiry = 'infinity' OR coalesce(try_cast(t.pr_expiry AS BIGINT) = 0, false)
     OR t.pr_expiry >= replace(l.first_date, '_', '')
),
first_dump AS (SELECT min(dump_date) AS d FROM restriction_dump_lines),
cohort AS (SELECT pageid, strptime(first_date, '%Y_%m_%d')::DATE AS first_date FROM listed),
snap AS (
  SELECT u.pr_page AS pageid, u.pr_type AS type, arg_max(u.pr_level, (u.line_id, u.pos)) AS level
  FROM unexpired u WHERE u.dump_date = (SELECT d FROM first_dump) GROUP BY u.pr_page, u.pr_type
),
events AS (
  SELECT page_id, meta_id AS event_id, any_value(meta_dt) AS meta_dt, any_value(page_restrictions) AS pr
  FROM restriction_changes
  WHERE database = 'enwiki' AND (year > 2026 OR (year = 2026 AND month >= 3))
  GROUP BY page_id, meta_id
),
entries AS (
  SELECT page_id, event_id,
         coalesce(try_cast(replace(replace(meta_dt, 'T', ' '), 'Z', '') AS TIMESTAMP), TIMESTAMP '1900-01-01') AS ev_at,
         try_strptime(substr(meta_dt, 1, 10), '%Y-%m-%d')::DATE AS day,
         unnest(json_keys(pr)) AS type, pr
  FROM events WHERE json_valid(pr)
),
ch AS (SELECT page_id, event_id, ev_at, day, type, json_extract_string(pr, '$."' || type || '"') AS level FROM entries),
replay_rows AS (
  SELECT s.pageid, s.type, s.level, 0 AS src, TIMESTAMP '1900-01-01' AS ev_at, '' AS event_id, true AS at_start_ok
  FROM snap s
  UNION ALL
  SELECT c.pageid, ch.type, ch.level, 1, ch.ev_at, ch.event_id, coalesce(ch.day <= c.first_date, false)
  FROM ch JOIN cohort c ON c.pageid = ch.page_id
),
per_type AS (
  SELECT pageid, type,
         arg_max(level, (src, ev_at, event_id)) FILTER (WHERE at_start_ok) AS s_level,
         count(*) FILTER (WHERE at_start_ok) AS s_n,
         arg_max(level, (src, ev_at, event_id)) AS a_level
  FROM replay_rows GROUP BY pageid, type
),
at_start AS (SELECT pageid, type, s_level AS level FROM per_type WHERE s_n > 0),
after_post AS (SELECT pageid, type, a_level AS level FROM per_type),
canon_s AS (SELECT pageid, string_agg(type || '=' || coalesce(level, ''), ',' ORDER BY type, level) AS state, count(*) AS n
            FROM at_start GROUP BY pageid),
canon_a AS (SELECT pageid, string_agg(type || '=' || coalesce(level, ''), ',' ORDER BY type, level) AS state, count(*) AS n
            FROM after_post GROUP BY pageid),
added AS (SELECT a.pageid, a.type, a.level FROM after_post a
          WHERE NOT EXISTS (SELECT 1 FROM at_start s WHERE s.pageid = a.pageid AND s.type = a.type
                            AND s.level IS NOT DISTINCT FROM a.level)),
removed AS (SELECT s.pageid, s.type, s.level FROM at_start s
            WHERE NOT EXISTS (SELECT 1 FROM after_post a WHERE s.pageid = a.pageid AND s.type = a.type
                              AND s.level IS NOT DISTINCT FROM a.level)),
canon_add AS (SELECT pageid, string_agg(type || '=' || coalesce(level, ''), ',' ORDER BY type, level) AS e FROM added GROUP BY pageid),
canon_rem AS (SELECT pageid, string_agg(type || '=' || coalesce(level, ''), ',' ORDER BY type, level) AS e FROM removed GROUP BY pageid),
study AS (
  SELECT c.pageid, c.first_date, s.state AS at_start, a.state AS after_post,
         CASE WHEN coalesce(a.n, 0) > coalesce(s.n, 0) THEN 'increased'
              WHEN coalesce(a.n, 0) < coalesce(s.n, 0) THEN 'decreased' ELSE 'same' END AS direction,
         ad.e AS added, rm.e AS removed
  FROM cohort c LEFT JOIN canon_s s USING (pageid) LEFT JOIN canon_a a USING (pageid)
  LEFT JOIN canon_add ad USING (pageid) LEFT JOIN canon_rem rm USING (pageid)
)
SELECT d.direction, count(s.pageid) AS n, count(s.pageid) / (SELECT count(*) FROM study) AS share,
       count(s.pageid) || ' (' || printf('%.3f', count(s.pageid) / (SELECT count(*) FROM study)) || ')' AS label
FROM (VALUES ('same'), ('increased'), ('decreased')) d(direction) LEFT JOIN study s USING (direction)
GROUP BY d.direction
)
SELECT 'watchers_at_listing' AS name, printf('%.3f [%.3f-%.3f]', mean, lo, hi) AS text FROM ci
UNION ALL SELECT direction, label FROM dirs
