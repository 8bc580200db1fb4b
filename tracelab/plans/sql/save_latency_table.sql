-- the written latency text reads back to the multipath latency
SELECT * FROM {{latency_multipath}}
