-- per sending address: segments delivered first, lost, repaired by another path, or sent again after another path's loss
WITH o AS (SELECT trace_id, min(clock_offset) AS clock_offset FROM {{clock_corrected_latency}} GROUP BY trace_id),
s AS (SELECT DISTINCT * FROM sender_frames WHERE proto = 6 AND dsn IS NOT NULL AND dack IS NOT NULL AND framelen > 100),
r AS (SELECT DISTINCT f.*, timestamp - coalesce(clock_offset, 0) AS rx FROM receiver_frames f LEFT JOIN o USING (trace_id)
      WHERE proto = 6 AND dsn IS NOT NULL AND dack IS NOT NULL AND framelen > 100),
n AS (SELECT s.*, (SELECT min(x.timestamp) FROM s x WHERE x.trace_id = s.trace_id AND x.dsn = s.dsn AND x.src = s.src
                   AND x.timestamp > s.timestamp) AS next_ts FROM s),
l AS (SELECT n.*, NOT EXISTS (SELECT 1 FROM r WHERE r.trace_id = n.trace_id AND r.dsn = n.dsn AND r.src = n.src AND r.dst = n.dst
        AND rx - n.timestamp > 0 AND rx - n.timestamp < 1.0 AND (next_ts IS NULL OR rx < next_ts)) AS lost FROM n),
g AS (SELECT trace_id, dsn, src AS first_src FROM r
      QUALIFY row_number() OVER (PARTITION BY trace_id, dsn ORDER BY timestamp, framenumber) = 1),
p AS (SELECT trace_id, dsn, src, bool_or(lost) AS lost, coalesce(any_value(first_src), '') AS first_src,
             EXISTS (SELECT 1 FROM s x WHERE x.trace_id = l.trace_id AND x.dsn = l.dsn AND x.src <> l.src) AS shared,
             bool_or(EXISTS (SELECT 1 FROM l x WHERE x.trace_id = l.trace_id AND x.dsn = l.dsn AND x.src <> l.src AND x.lost
                             AND x.timestamp < l.timestamp)) AS repair
      FROM l LEFT JOIN g USING (trace_id, dsn) GROUP BY ALL)
SELECT trace_id, src, count(*) AS segments, count_if(first_src = src) AS first_delivered, count_if(shared) AS shared,
       count_if(shared AND first_src = src) AS shared_first, count_if(lost) AS lost,
       count_if(lost AND first_src <> src AND first_src <> '') AS lost_repaired, count_if(repair) AS repairs,
       count_if(lost) / count(*) AS loss_share
FROM p GROUP BY trace_id, src
