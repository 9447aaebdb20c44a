-- Share of unprotected pages that get protected in the two weeks after listing, beside never-listed pages.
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
l AS (SELECT DISTINCT pageid, strptime(first_date, '%Y_%m_%d')::DATE AS d FROM listed_pages),
c AS (SELECT DISTINCT page_id AS pageid FROM revisions WHERE page_id NOT IN (SELECT pageid FROM l)),
p AS (SELECT pageid, d, true AS listed FROM l UNION ALL SELECT pageid, d, false FROM c, (SELECT DISTINCT d FROM l)),
e AS (SELECT DISTINCT page_id, meta_id, year, month, replace(replace(meta_dt, 'T', ' '), 'Z', '')::TIMESTAMP AS ev_at,
             meta_dt[:10]::DATE AS day, unnest(json_keys(page_restrictions)) AS type, page_restrictions AS pr
      FROM restriction_changes WHERE database = 'enwiki' AND json_valid(page_restrictions)),
ch AS (SELECT *, json_extract_string(pr, '$."' || type || '"') AS level FROM e),
s AS (SELECT p.pageid, p.d, pr_type AS type, pr_level AS level, 0 AS src, TIMESTAMP '1900-01-01' AS ev_at, '' AS id, line_id, pos
      FROM tuples JOIN p ON pageid = pr_page
      WHERE dump_date = (SELECT min(dump_date) FROM restriction_dump_lines)
        AND (pr_expiry IS NULL OR pr_expiry = 'infinity' OR coalesce(try_cast(pr_expiry AS BIGINT) = 0, false)
             OR pr_expiry >= strftime(p.d, '%Y%m%d'))
      UNION ALL
      SELECT p.pageid, p.d, type, level, 1, ev_at, meta_id, 0, 0 FROM ch JOIN p ON page_id = pageid AND day <= p.d
      WHERE year > 2026 OR month >= 3),
st AS (SELECT pageid, d, type, arg_max(level, (src, ev_at, id, line_id, pos)) AS level FROM s GROUP BY ALL),
free AS (SELECT p.*, EXISTS (SELECT 1 FROM ch WHERE page_id = p.pageid AND day > p.d AND day <= p.d + 14 AND level <> '') AS got
         FROM p WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.pageid = p.pageid AND st.d = p.d AND level <> '')),
g AS (SELECT d, count(f.pageid) FILTER (listed) AS n_listed, count(f.pageid) FILTER (NOT listed) AS n_control,
             avg(got::INT) FILTER (listed) AS share_listed, avg(got::INT) FILTER (NOT listed) AS share_control
      FROM (SELECT DISTINCT d FROM l) LEFT JOIN free f USING (d) GROUP BY d),
x AS (SELECT *, share_listed - share_control AS effect FROM g)
SELECT strftime(d, '%Y-%m-%d') AS cohort, n_listed, n_control, share_listed, share_control, effect FROM x
UNION ALL
SELECT 'all', coalesce(sum(n_listed), 0)::BIGINT,
       (SELECT count(DISTINCT pageid) FROM free WHERE NOT listed AND d IN (SELECT d FROM x WHERE effect IS NOT NULL)),
       sum(share_listed * n_listed) / sum(n_listed), sum(share_control * n_listed) / sum(n_listed), sum(effect * n_listed) / sum(n_listed)
FROM x WHERE effect IS NOT NULL
