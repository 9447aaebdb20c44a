-- Daily gain in watchers of listed pages and of others, by the digits of the first count.
WITH ok AS (SELECT response_id, fetched_at,
                   from_json(body, '{"query": {"pages": [{"pageid": "BIGINT", "watchers": "BIGINT", "visitingwatchers": "BIGINT",
                                                          "missing": "JSON"}]}}') AS j
            FROM page_info_responses WHERE json_valid(body) AND lang = 'en'),
u AS (SELECT response_id, fetched_at, unnest(j.query.pages) AS p FROM ok WHERE j.query.pages IS NOT NULL),
e AS (SELECT p.pageid, fetched_at AS ts, response_id, coalesce(p.watchers, 0) AS w, coalesce(p.visitingwatchers, 0) AS v
      FROM u WHERE p.missing IS NULL AND p.pageid IS NOT NULL),
b AS (SELECT pageid, arg_min((ts, w, v), (ts, response_id)) AS a, arg_max((ts, w, v), (ts, response_id)) AS z FROM e GROUP BY pageid),
l AS (SELECT DISTINCT pageid, CAST(strptime(first_date, '%Y_%m_%d') AS TIMESTAMP) AS ts, watchers, visitingwatchers FROM listed_pages),
s AS (SELECT b.pageid, l.pageid IS NOT NULL AS listed, CASE WHEN listed THEN l.ts ELSE a[1] END AS start, z[1] AS stop,
             CASE WHEN listed THEN watchers ELSE a[2] END AS w0, CASE WHEN listed THEN visitingwatchers ELSE a[3] END AS v0,
             z[2] AS w1, z[3] AS v1 FROM b LEFT JOIN l USING (pageid)),
m AS (SELECT 'watchers' AS measure, listed, start, stop, w0 AS c0, w1 AS c1 FROM s
      UNION ALL SELECT 'visitingwatchers', listed, start, stop, v0, v1 FROM s),
r AS (SELECT measure, listed, length(c0::VARCHAR)::INT AS digits, (c1 - c0) / (epoch(stop - start) / 86400) AS rate
      FROM m WHERE c0 IS NOT NULL AND epoch(stop - start) >= 86400),
g AS (SELECT measure, digits, count_if(listed)::BIGINT AS n_listed, count_if(NOT listed)::BIGINT AS n_control,
             avg(rate) FILTER (listed) AS mean_listed, avg(rate) FILTER (NOT listed) AS mean_control FROM r GROUP BY ALL),
x AS (SELECT *, mean_listed - mean_control AS effect FROM g)
SELECT * FROM x
UNION ALL
SELECT measure, 0, coalesce(sum(n_listed), 0)::BIGINT, coalesce(sum(n_control), 0)::BIGINT,
       sum(mean_listed * n_listed) / sum(n_listed), sum(mean_control * n_listed) / sum(n_listed), sum(effect * n_listed) / sum(n_listed)
FROM (VALUES ('watchers'), ('visitingwatchers')) t(measure) LEFT JOIN (SELECT * FROM x WHERE effect IS NOT NULL) USING (measure)
GROUP BY measure
