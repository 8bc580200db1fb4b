-- per trace and sending address: role, sends, lost sends, loss ratio
SELECT x.trace_id, x.src, any_value(h.role) AS role, count(*) AS sends, count(*) FILTER (WHERE rx_framenumber IS NULL) AS lost,
       CAST(count(*) FILTER (WHERE rx_framenumber IS NULL) AS DOUBLE) / count(*) AS loss_ratio
FROM {{tx_rx}} x LEFT JOIN testbed_hosts h ON h.address = x.src GROUP BY x.trace_id, x.src
