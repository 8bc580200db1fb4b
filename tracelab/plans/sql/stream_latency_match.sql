-- the streamed match ends equal to the batch multipath latency
SELECT * FROM {{latency_multipath}}
