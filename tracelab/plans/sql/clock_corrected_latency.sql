-- multipath latency with the clock offset estimated from the fastest frames of both directions
WITH s AS (SELECT trace_id, src, srcport, dst, dstport, tcpseq, tcpack, min(timestamp) AS t FROM sender_frames WHERE proto = 6 GROUP BY ALL),
r AS (SELECT trace_id, src, srcport, dst, dstport, tcpseq, tcpack, min(timestamp) AS t FROM receiver_frames WHERE proto = 6 GROUP BY ALL),
m AS (SELECT trace_id, src, dst, r.t - s.t AS diff FROM s JOIN r USING (trace_id, src, srcport, dst, dstport, tcpseq, tcpack)),
v AS (SELECT DISTINCT trace_id, server FROM traces),
o AS (SELECT trace_id, src AS a, min(diff) AS fwd FROM m JOIN v USING (trace_id) WHERE dst = server GROUP BY ALL),
b AS (SELECT trace_id, dst AS a, max(diff) AS back FROM m JOIN v USING (trace_id) WHERE src = server GROUP BY ALL),
c AS (SELECT trace_id, (fwd + back) / 2 AS clock_offset FROM o JOIN b USING (trace_id, a) WHERE fwd >= back
      QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY fwd - back, a) = 1),
fs AS (SELECT trace_id, dsn, min(timestamp) AS src_timestamp, min(dst) AS dst, min(framelen) AS src_len
       FROM sender_frames WHERE proto = 6 AND dsn IS NOT NULL AND dack IS NOT NULL GROUP BY ALL),
fr AS (SELECT trace_id, dsn, min(timestamp) AS dst_timestamp, min(framelen) AS dst_len
       FROM receiver_frames WHERE proto = 6 AND dsn IS NOT NULL AND dack IS NOT NULL GROUP BY ALL)
SELECT trace_id, dsn, src_timestamp, dst, src_len, dst_timestamp, dst_len, clock_offset,
       dst_timestamp - src_timestamp - coalesce(clock_offset, 0) AS latency
FROM fs JOIN fr USING (trace_id, dsn) LEFT JOIN c USING (trace_id) WHERE latency > 0 AND latency < 10
