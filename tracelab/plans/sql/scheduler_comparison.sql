-- per normalised scheduler: traces, data segments, lost, extra receptions, mean multipath latency
WITH sch AS (SELECT trace_id, lower(trim(scheduler)) AS scheduler FROM traces WHERE scheduler IS NOT NULL),
seg AS (SELECT DISTINCT trace_id, dsn FROM sender_frames WHERE proto = 6 AND framelen > 0 AND dsn IS NOT NULL),
rx AS (SELECT trace_id, dsn, count(*) AS k FROM (SELECT DISTINCT * FROM receiver_frames WHERE proto = 6 AND framelen > 0 AND dsn IS NOT NULL)
       GROUP BY trace_id, dsn),
per AS (SELECT seg.trace_id, count(*) AS segments, count(*) FILTER (WHERE rx.k IS NULL) AS lost,
               coalesce(sum(rx.k - 1), 0) AS extra FROM seg LEFT JOIN rx ON seg.trace_id = rx.trace_id AND seg.dsn = rx.dsn
        GROUP BY seg.trace_id),
lat AS (SELECT trace_id, sum(latency) AS ls, count(*) AS ln FROM {{latency_multipath}} GROUP BY trace_id)
SELECT scheduler, count(*) AS traces, coalesce(sum(segments), 0) AS segments, coalesce(sum(lost), 0) AS lost,
       CASE WHEN coalesce(sum(segments), 0) = 0 THEN NULL ELSE CAST(sum(lost) AS DOUBLE) / sum(segments) END AS lost_ratio,
       coalesce(sum(extra), 0) AS extra_receptions, sum(ls) / sum(ln) AS mean_latency
FROM sch LEFT JOIN per ON per.trace_id = sch.trace_id LEFT JOIN lat ON lat.trace_id = sch.trace_id
GROUP BY scheduler
