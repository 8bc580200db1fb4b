-- per trace and capture: rows, repeated rows, timestamp backsteps, data frames without dsn
WITH sx AS (
  SELECT trace_id, count(*) AS rows, count(*) FILTER (WHERE proto = 6 AND framelen > 0 AND dsn IS NULL) AS null_dsn FROM sender_frames GROUP BY trace_id),
sd AS (SELECT trace_id, count(*) AS d FROM (SELECT DISTINCT * FROM sender_frames) GROUP BY trace_id),
sb AS (SELECT trace_id, count(*) FILTER (WHERE ts < pts) AS backsteps FROM (
         SELECT trace_id, ts, lag(ts) OVER (PARTITION BY trace_id ORDER BY framenumber) AS pts FROM (
           SELECT trace_id, framenumber, min(timestamp) AS ts FROM sender_frames GROUP BY trace_id, framenumber)) GROUP BY trace_id),
rx AS (
  SELECT trace_id, count(*) AS rows, count(*) FILTER (WHERE proto = 6 AND framelen > 0 AND dsn IS NULL) AS null_dsn FROM receiver_frames GROUP BY trace_id),
rd AS (SELECT trace_id, count(*) AS d FROM (SELECT DISTINCT * FROM receiver_frames) GROUP BY trace_id),
rb AS (SELECT trace_id, count(*) FILTER (WHERE ts < pts) AS backsteps FROM (
         SELECT trace_id, ts, lag(ts) OVER (PARTITION BY trace_id ORDER BY framenumber) AS pts FROM (
           SELECT trace_id, framenumber, min(timestamp) AS ts FROM receiver_frames GROUP BY trace_id, framenumber)) GROUP BY trace_id),
ids AS (SELECT trace_id FROM sx UNION SELECT trace_id FROM rx)
SELECT ids.trace_id,
  coalesce(sx.rows, 0) AS sender_rows, coalesce(sx.rows - sd.d, 0) AS sender_repeated, coalesce(sb.backsteps, 0) AS sender_backsteps,
  coalesce(sx.null_dsn, 0) AS sender_null_dsn,
  coalesce(rx.rows, 0) AS receiver_rows, coalesce(rx.rows - rd.d, 0) AS receiver_repeated, coalesce(rb.backsteps, 0) AS receiver_backsteps,
  coalesce(rx.null_dsn, 0) AS receiver_null_dsn
FROM ids LEFT JOIN sx ON sx.trace_id = ids.trace_id LEFT JOIN sd ON sd.trace_id = ids.trace_id LEFT JOIN sb ON sb.trace_id = ids.trace_id
  LEFT JOIN rx ON rx.trace_id = ids.trace_id LEFT JOIN rd ON rd.trace_id = ids.trace_id LEFT JOIN rb ON rb.trace_id = ids.trace_id
