-- every multipath data send matched to receptions within 1 s before the next send of the same (dsn, tcpseq)
WITH s AS (
  SELECT trace_id, framenumber, timestamp, src, srcport, dst, dstport, proto, framelen, tcpseq, tcpack, dsn, dack,
         coalesce(lead(timestamp) OVER (PARTITION BY trace_id, dsn, tcpseq ORDER BY timestamp, framenumber), 'Infinity'::DOUBLE) AS next_ts
  FROM sender_frames WHERE proto = 6 AND dsn IS NOT NULL AND dack IS NOT NULL AND framelen > 100),
r AS (SELECT trace_id, dsn, src, dst, timestamp AS rx_timestamp, framenumber AS rx_framenumber
      FROM receiver_frames WHERE proto = 6 AND dsn IS NOT NULL AND dack IS NOT NULL AND framelen > 100),
j AS (
  SELECT s.*, coalesce(r.rx_timestamp, 'Infinity'::DOUBLE) AS rx_timestamp, r.rx_framenumber
  FROM s LEFT JOIN r ON s.trace_id = r.trace_id AND s.dsn = r.dsn AND s.src = r.src AND s.dst = r.dst
    AND r.rx_timestamp > s.timestamp AND r.rx_timestamp < s.next_ts AND r.rx_timestamp - s.timestamp < 1.0),
single AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY trace_id, timestamp, framenumber) AS c FROM j) WHERE c = 1)
SELECT trace_id, framenumber, timestamp, src, srcport, dst, dstport, proto, framelen, tcpseq, tcpack, dsn, dack,
       next_ts, rx_timestamp, rx_framenumber,
       CAST(row_number() OVER (PARTITION BY trace_id, dsn ORDER BY rx_timestamp, framenumber, rx_framenumber) AS INTEGER) AS rx_order,
       CAST(row_number() OVER (PARTITION BY trace_id, dsn ORDER BY timestamp, framenumber, rx_framenumber) AS INTEGER) AS tx_order,
       rx_timestamp - timestamp AS latency
FROM single
