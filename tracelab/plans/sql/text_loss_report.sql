-- per run of paired capture files: losses and short-path repairs, as the loss report
WITH fr AS (SELECT regexp_extract(file, '^(.*)/[^/]*$', 1) AS run, * FROM {{ingest_frame_captures}}),
paired AS (SELECT regexp_extract(file, '^(.*)/[^/]*$', 1) AS run FROM capture_lines GROUP BY 1
           HAVING bool_or(suffix(file, 'sender.tsv')) AND bool_or(suffix(file, 'receiver.tsv'))),
snd AS (SELECT * FROM fr WHERE suffix(file, 'sender.tsv') AND run IN (SELECT run FROM paired)),
rcv AS (SELECT * FROM fr WHERE suffix(file, 'receiver.tsv') AND run IN (SELECT run FROM paired)),
s AS (SELECT run, framenumber, timestamp, src, srcport, dst, dstport, proto, framelen, tcpseq, tcpack, dsn, dack,
         coalesce(lead(timestamp) OVER (PARTITION BY run, dsn, tcpseq ORDER BY timestamp, framenumber), 'Infinity'::DOUBLE) AS next_ts
      FROM snd WHERE proto = 6 AND dsn IS NOT NULL AND dack IS NOT NULL AND framelen > 100),
r AS (SELECT run, dsn, src, dst, timestamp AS rx_timestamp, framenumber AS rx_framenumber
      FROM rcv WHERE proto = 6 AND dsn IS NOT NULL AND dack IS NOT NULL AND framelen > 100),
j AS (SELECT s.*, coalesce(r.rx_timestamp, 'Infinity'::DOUBLE) AS rx_timestamp, r.rx_framenumber
      FROM s LEFT JOIN r ON s.run = r.run AND s.dsn = r.dsn AND s.src = r.src AND s.dst = r.dst
        AND r.rx_timestamp > s.timestamp AND r.rx_timestamp < s.next_ts AND r.rx_timestamp - s.timestamp < 1.0),
single AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY run, timestamp, framenumber) AS c FROM j) WHERE c = 1),
x AS (SELECT *, row_number() OVER (PARTITION BY run, dsn ORDER BY rx_timestamp, framenumber, rx_framenumber) AS rx_order,
             row_number() OVER (PARTITION BY run, dsn ORDER BY timestamp, framenumber, rx_framenumber) AS tx_order FROM single),
t AS (SELECT x.*, h.role FROM x LEFT JOIN testbed_hosts h ON h.address = x.src),
seg AS (
  SELECT run, dsn, bool_or(rx_framenumber IS NULL) AS lost, bool_or(rx_framenumber IS NULL AND role = 'long') AS long_lost,
    coalesce(max(tcpseq) <> min(tcpseq), false) AS both_paths, bool_or(role = 'short' AND rx_order = 1) AS short_first,
    bool_or(role = 'long' AND rx_order = 1) AS long_first, bool_or(role = 'short') AS short_any, bool_or(role = 'long') AS long_any,
    bool_or(role = 'short' AND tx_order = 1) AS short_first_send, bool_or(role = 'long' AND tx_order = 1) AS long_first_send
  FROM t GROUP BY run, dsn),
c AS (
  SELECT run, count(*) FILTER (WHERE lost) AS losses, count(*) FILTER (WHERE long_lost) AS long_losses,
    count(*) FILTER (WHERE long_lost AND both_paths AND short_first) AS short_corrections,
    count(*) FILTER (WHERE short_any) AS short_segments, count(*) FILTER (WHERE short_first) AS short_first_arrivals,
    count(*) FILTER (WHERE long_any) AS long_segments, count(*) FILTER (WHERE long_first) AS long_first_arrivals,
    count(*) FILTER (WHERE short_first_send) AS short_first_sends,
    count(*) FILTER (WHERE long_first_send AND short_first) AS long_sent_short_arrived
  FROM seg GROUP BY run),
rs AS (SELECT run, count(*) FILTER (WHERE k > 1) AS resent_segments FROM (
         SELECT run, dsn, count(*) AS k FROM snd WHERE proto = 6 AND dsn IS NOT NULL AND dack IS NOT NULL AND framelen > 100
         GROUP BY run, dsn) GROUP BY run)
SELECT c.run, losses, long_losses, short_corrections,
  CASE WHEN long_losses = 0 THEN NULL ELSE 100.0 * short_corrections / long_losses END AS short_correction_pct,
  long_losses - short_corrections AS long_uncorrected, short_segments, short_first_arrivals,
  CASE WHEN short_segments = 0 THEN NULL ELSE 100.0 * short_first_arrivals / short_segments END AS short_first_arrival_pct,
  long_segments, long_first_arrivals, short_first_sends, long_sent_short_arrived, coalesce(rs.resent_segments, 0) AS resent_segments
FROM c LEFT JOIN rs ON c.run = rs.run
