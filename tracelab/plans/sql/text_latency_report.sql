-- per run of paired capture files, thinned CDF of multipath latency
-- the sequential thinning walk, literally: thresholds X, Y start at min and 0 and move by xstep, ystep per kept point
WITH RECURSIVE v0 AS (
  WITH fr AS (SELECT regexp_extract(file, '^(.*)/[^/]*$', 1) AS run, * FROM {{ingest_frame_captures}}),
  paired AS (SELECT regexp_extract(file, '^(.*)/[^/]*$', 1) AS run FROM capture_lines GROUP BY 1
             HAVING bool_or(suffix(file, 'sender.tsv')) AND bool_or(suffix(file, 'receiver.tsv'))),
  snd AS (SELECT * FROM fr WHERE suffix(file, 'sender.tsv') AND run IN (SELECT run FROM paired)),
  rcv AS (SELECT * FROM fr WHERE suffix(file, 'receiver.tsv') AND run IN (SELECT run FROM paired)),
  s AS (SELECT run, dsn, min(timestamp) AS src_timestamp FROM snd WHERE proto = 6 AND dsn IS NOT NULL AND dack IS NOT NULL GROUP BY run, dsn),
  r AS (SELECT run, dsn, min(timestamp) AS dst_timestamp FROM rcv WHERE proto = 6 AND dsn IS NOT NULL AND dack IS NOT NULL GROUP BY run, dsn)
  SELECT s.run AS g, dst_timestamp - src_timestamp AS x FROM s JOIN r ON s.run = r.run AND s.dsn = r.dsn
  WHERE dst_timestamp - src_timestamp > 0 AND dst_timestamp - src_timestamp < 10.0),
v AS (
  SELECT g, x, row_number() OVER (PARTITION BY g ORDER BY x) - 1 AS i, count(*) OVER (PARTITION BY g) AS n,
         min(x) OVER (PARTITION BY g) AS mn, max(x) OVER (PARTITION BY g) AS mx
  FROM v0 WHERE x IS NOT NULL),
p AS (SELECT *, (mx - mn) / 101.0 AS xstep, n // 101 AS ystep, (n * 997) // 1000 AS tail FROM v),
walk AS (
  SELECT g, i, x, n, xstep, ystep, tail, mn + xstep AS nx, ystep AS ny, true AS kept FROM p WHERE i = 0
  UNION ALL
  SELECT p.g, p.i, p.x, p.n, p.xstep, p.ystep, p.tail,
         w.nx + CASE WHEN (p.x >= w.nx OR p.i >= w.ny) THEN p.xstep ELSE 0 END,
         w.ny + CASE WHEN (p.x >= w.nx OR p.i >= w.ny) THEN p.ystep ELSE 0 END,
         (p.x >= w.nx OR p.i >= w.ny)
  FROM walk w JOIN p ON p.g = w.g AND p.i = w.i + 1)
SELECT g AS run, x, CAST(i AS DOUBLE) / n AS y FROM walk WHERE kept
