-- Seeded percentile bootstrap (B = 1000, alpha = 0.01, seed 42) of watchers at listing.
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
