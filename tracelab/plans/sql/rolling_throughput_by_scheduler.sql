-- sliding-window throughput of traces with a scheduler, titled 'scheduler trace title'
SELECT concat_ws(' ', lower(trim(t.scheduler)), CAST(r.trace_id AS VARCHAR), r.title) AS title, r.x, r.y, r.pktcount
FROM {{rolling_throughput}} r JOIN traces t ON t.trace_id = r.trace_id WHERE t.scheduler IS NOT NULL
