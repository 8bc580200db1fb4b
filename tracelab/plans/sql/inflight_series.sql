-- per tap run and distinct time, packets in flight
SELECT DISTINCT trace_id, timestamp, inflight FROM {{packets_in_flight}}
