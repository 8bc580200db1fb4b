-- careful latency rows with negative latency
SELECT * FROM {{latency_careful}} WHERE latency < 0
