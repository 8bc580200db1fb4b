-- multipath one-way latency: first send and first reception per (trace, dsn), 0 < delay < 10 s
WITH s AS (
  SELECT trace_id, dsn, min(timestamp) AS src_timestamp, min(dst) AS dst, min(framelen) AS src_len
  FROM sender_frames WHERE proto = 6 AND dsn IS NOT NULL AND dack IS NOT NULL GROUP BY trace_id, dsn),
r AS (
  SELECT trace_id, dsn, min(timestamp) AS dst_timestamp, min(framelen) AS dst_len
  FROM receiver_frames WHERE proto = 6 AND dsn IS NOT NULL AND dack IS NOT NULL GROUP BY trace_id, dsn)
SELECT s.trace_id, s.dsn, src_timestamp, dst, src_len, dst_timestamp, dst_len, dst_timestamp - src_timestamp AS latency
FROM s JOIN r ON s.trace_id = r.trace_id AND s.dsn = r.dsn
WHERE dst_timestamp - src_timestamp > 0 AND dst_timestamp - src_timestamp < 10.0
