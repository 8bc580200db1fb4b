-- per tap file and distinct time, packets in flight
WITH c AS (
  SELECT *, CASE WHEN rn = 1 AND cap = 0 THEN 1 WHEN rn = 1 AND cap = 3 THEN -1 ELSE 0 END AS change FROM (
    SELECT *, row_number() OVER (PARTITION BY file, tcpseq, cap ORDER BY timestamp, framenumber) AS rn FROM {{ingest_tap_captures}}))
SELECT DISTINCT file, timestamp,
  sum(change) OVER (PARTITION BY file ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS inflight
FROM c
