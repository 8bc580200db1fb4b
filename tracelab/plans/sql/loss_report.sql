-- per trace, counts of distinct dsn: losses per path and short-path repairs of long-path losses
WITH t AS (SELECT x.*, h.role FROM {{tx_rx}} x LEFT JOIN testbed_hosts h ON h.address = x.src),
seg AS (
  SELECT trace_id, dsn,
    bool_or(rx_framenumber IS NULL) AS lost,
    bool_or(rx_framenumber IS NULL AND role = 'long') AS long_lost,
    coalesce(max(tcpseq) <> min(tcpseq), false) AS both_paths,
    bool_or(role = 'short' AND rx_order = 1) AS short_first,
    bool_or(role = 'long' AND rx_order = 1) AS long_first,
    bool_or(role = 'short') AS short_any,
    bool_or(role = 'long') AS long_any,
    bool_or(role = 'short' AND tx_order = 1) AS short_first_send,
    bool_or(role = 'long' AND tx_order = 1) AS long_first_send
  FROM t GROUP BY trace_id, dsn),
c AS (
  SELECT trace_id,
    count(*) FILTER (WHERE lost) AS losses,
    count(*) FILTER (WHERE long_lost) AS long_losses,
    count(*) FILTER (WHERE long_lost AND both_paths AND short_first) AS short_corrections,
    count(*) FILTER (WHERE short_any) AS short_segments,
    count(*) FILTER (WHERE short_first) AS short_first_arrivals,
    count(*) FILTER (WHERE long_any) AS long_segments,
    count(*) FILTER (WHERE long_first) AS long_first_arrivals,
    count(*) FILTER (WHERE short_first_send) AS short_first_sends,
    count(*) FILTER (WHERE long_first_send AND short_first) AS long_sent_short_arrived
  FROM seg GROUP BY trace_id),
rs AS (SELECT trace_id, count(*) FILTER (WHERE k > 1) AS resent_segments FROM (
         SELECT trace_id, dsn, count(*) AS k FROM sender_frames
         WHERE proto = 6 AND dsn IS NOT NULL AND dack IS NOT NULL AND framelen > 100 GROUP BY trace_id, dsn)
       GROUP BY trace_id)
SELECT c.trace_id, losses, long_losses, short_corrections,
  CASE WHEN long_losses = 0 THEN NULL ELSE 100.0 * short_corrections / long_losses END AS short_correction_pct,
  long_losses - short_corrections AS long_uncorrected, short_segments, short_first_arrivals,
  CASE WHEN short_segments = 0 THEN NULL ELSE 100.0 * short_first_arrivals / short_segments END AS short_first_arrival_pct,
  long_segments, long_first_arrivals, short_first_sends, long_sent_short_arrived, coalesce(rs.resent_segments, 0) AS resent_segments
FROM c LEFT JOIN rs ON c.trace_id = rs.trace_id
