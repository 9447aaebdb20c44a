-- Listed pages per dump, restriction type and level.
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
last_levels AS (
  SELECT dump_date, pr_page, pr_type, arg_max(pr_level, (line_id, pos)) AS pr_level
  FROM unexpired GROUP BY dump_date, pr_page, pr_type
)
SELECT dump_date, pr_type, pr_level, count(DISTINCT pr_page) AS n FROM last_levels GROUP BY dump_date, pr_type, pr_level
