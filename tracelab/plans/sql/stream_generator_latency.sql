-- the streamed generator latency ends equal to the batch one, midnight corrected
SELECT * FROM {{latency_generator_wrapped}}
