-- ARIMA(1,1,0) per event type: warm-up of 10 rows, first 80% train, slope and intercept of
-- each difference on the previous one, and the one-step holdout error.
WITH typed AS (
    SELECT date_trunc('hour', ts) AS ts,
           CASE event_type WHEN 'click' THEN 1 WHEN 'error' THEN 2 WHEN 'purchase' THEN 3
                           WHEN 'signup' THEN 4 WHEN 'view' THEN 5 END AS Junction
    FROM events
), span AS (SELECT min(ts) AS lo, max(ts) AS hi FROM typed),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM span),
grid AS (SELECT ts, j AS Junction FROM hours, (SELECT unnest([1, 2, 3, 4, 5]) AS j)),
counts AS (SELECT Junction, ts, count(*) AS n FROM typed WHERE Junction IS NOT NULL GROUP BY 1, 2),
series AS (SELECT g.Junction, g.ts, CAST(coalesce(c.n, 0) AS DOUBLE) AS y FROM grid g LEFT JOIN counts c USING (Junction, ts)),
numbered AS (
    SELECT Junction, ts, y, row_number() OVER (PARTITION BY Junction ORDER BY ts) - 10 AS pos,
           count(*) OVER (PARTITION BY Junction) - 10 AS n
    FROM series
), post AS (SELECT *, floor(0.8::DOUBLE * n) AS n_train FROM numbered WHERE pos >= 1),
diffs AS (
    SELECT *, y - lag(y) OVER w AS z, lag(y) OVER w AS y1 FROM post WINDOW w AS (PARTITION BY Junction ORDER BY ts)
), lagged AS (SELECT *, lag(z) OVER (PARTITION BY Junction ORDER BY ts) AS z1 FROM diffs),
fit AS (
    SELECT Junction, regr_intercept(z, z1) AS intercept, regr_slope(z, z1) AS ar_1,
           count(*) FILTER (WHERE z IS NOT NULL AND z1 IS NOT NULL) AS n_obs
    FROM lagged WHERE pos <= n_train GROUP BY 1
), scored AS (
    SELECT l.Junction, abs(l.y - (l.y1 + f.intercept + f.ar_1 * l.z1)) AS err
    FROM lagged l JOIN fit f USING (Junction) WHERE l.pos > l.n_train AND l.z1 IS NOT NULL
)
SELECT f.Junction, f.intercept, f.ar_1, avg(s.err) AS mae, f.n_obs, count(s.err) AS n_val
FROM fit f LEFT JOIN scored s USING (Junction)
GROUP BY f.Junction, f.intercept, f.ar_1, f.n_obs
