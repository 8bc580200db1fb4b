-- generator-log latency, one day added when the difference is below minus half a day
SELECT * EXCLUDE (d), CASE WHEN d < -43200 THEN d + 86400 ELSE d END AS latency FROM (
  SELECT *, dst_timestamp - src_timestamp AS d FROM (
    SELECT *, CAST(tx_hour * 3600 + tx_minute * 60 AS DOUBLE) + tx_second AS src_timestamp,
              CAST(rx_hour * 3600 + rx_minute * 60 AS DOUBLE) + rx_second AS dst_timestamp
    FROM generator_log))
