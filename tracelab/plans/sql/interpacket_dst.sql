-- gaps between consecutive receptions per trace and receiving address
SELECT trace_id, dst, timestamp, framelen, ipt FROM (
  SELECT trace_id, dst, dst_timestamp AS timestamp, framelen,
         dst_timestamp - lag(dst_timestamp) OVER (PARTITION BY trace_id, dst ORDER BY dst_timestamp, dst_framenumber, src_framenumber) AS ipt
  FROM {{journey}} WHERE dst_timestamp IS NOT NULL) WHERE ipt IS NOT NULL
