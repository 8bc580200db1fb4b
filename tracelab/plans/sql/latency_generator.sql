-- generator-log latency from times of day, no midnight handling
SELECT *, dst_timestamp - src_timestamp AS latency FROM (
  SELECT *, CAST(tx_hour * 3600 + tx_minute * 60 AS DOUBLE) + tx_second AS src_timestamp,
            CAST(rx_hour * 3600 + rx_minute * 60 AS DOUBLE) + rx_second AS dst_timestamp
  FROM generator_log)
