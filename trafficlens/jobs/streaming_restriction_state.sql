-- Every wiki page's state after all change events, with its last event and event count.
WITH events AS (
  SELECT meta_id AS event_id, any_value(database) AS database, any_value(page_id) AS page_id,
         any_value(meta_dt) AS meta_dt, any_value(page_restrictions) AS pr
  FROM restriction_changes GROUP BY meta_id
), timed AS (
  SELECT *, coalesce(try_cast(replace(replace(meta_dt, 'T', ' '), 'Z', '') AS TIMESTAMP), TIMESTAMP '1900-01-01') AS ev_at
  FROM events
), entries AS (
  SELECT database, page_id, event_id, ev_at, unnest(json_keys(pr)) AS type, pr FROM timed WHERE json_valid(pr)
), ch AS (SELECT database, page_id, event_id, ev_at, type, json_extract_string(pr, '$."' || type || '"') AS level FROM entries),
per_type AS (SELECT database, page_id, type, arg_max(level, (ev_at, event_id)) AS level
             FROM ch GROUP BY database, page_id, type),
states AS (SELECT database, page_id, string_agg(type || '=' || coalesce(level, ''), ',' ORDER BY type, level) AS state
           FROM per_type GROUP BY database, page_id),
summary AS (SELECT database, page_id, arg_max(meta_dt, (ev_at, event_id)) AS last_event, count(*) AS n_events
            FROM timed GROUP BY database, page_id)
SELECT s.database, s.page_id, st.state, s.last_event, s.n_events FROM summary s LEFT JOIN states st USING (database, page_id)
