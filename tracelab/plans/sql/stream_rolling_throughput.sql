-- the streamed sliding-window throughput ends equal to the batch one
SELECT * FROM {{rolling_throughput}}
