-- the streamed packets in flight end equal to the batch series
SELECT * FROM {{inflight_series}}
