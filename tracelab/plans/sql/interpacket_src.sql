-- gaps between consecutive journey rows per trace and sending address
SELECT trace_id, src, timestamp, framelen, ipt FROM (
  SELECT trace_id, src, src_timestamp AS timestamp, framelen,
         src_timestamp - lag(src_timestamp) OVER (PARTITION BY trace_id, src ORDER BY src_timestamp, src_framenumber, dst_framenumber NULLS FIRST) AS ipt
  FROM {{journey}}) WHERE ipt IS NOT NULL
