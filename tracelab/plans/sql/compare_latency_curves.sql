-- thinned CDF of each whole latency set: multipath, tcp, generator, tap
-- the sequential thinning walk, literally: thresholds X, Y start at min and 0 and move by xstep, ystep per kept point
WITH RECURSIVE v0 AS (
  SELECT 'multipath' AS g, latency AS x FROM {{latency_multipath}}
  UNION ALL SELECT 'tcp', latency FROM {{latency_tcp}}
  UNION ALL SELECT 'generator', latency FROM {{latency_generator}}
  UNION ALL SELECT 'tap', latency FROM {{tap_latency}} WHERE latency IS NOT NULL),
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
SELECT title, x, y FROM (SELECT *, count(*) OVER (PARTITION BY title) AS c FROM (SELECT g AS title, x, CAST(i AS DOUBLE) / n AS y FROM walk WHERE kept)) WHERE c >= 2
