-- Every hour of the events table per mapped event type, with event counts (zero when none).
WITH typed AS (
    SELECT date_trunc('hour', ts) AS ts,
           CASE event_type WHEN 'click' THEN 1 WHEN 'error' THEN 2 WHEN 'purchase' THEN 3
                           WHEN 'signup' THEN 4 WHEN 'view' THEN 5 END AS Junction
    FROM events
), span AS (SELECT min(ts) AS lo, max(ts) AS hi FROM typed),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM span),
grid AS (SELECT ts, j AS Junction FROM hours, (SELECT unnest([1, 2, 3, 4, 5]) AS j)),
counts AS (SELECT Junction, ts, count(*) AS n FROM typed WHERE Junction IS NOT NULL GROUP BY 1, 2)
SELECT strftime(g.ts, '%Y%m%d%H') || CAST(g.Junction AS VARCHAR) AS ID, g.ts, CAST(g.Junction AS BIGINT) AS Junction,
       CAST(coalesce(c.n, 0) AS BIGINT) AS Vehicles
FROM grid g LEFT JOIN counts c USING (Junction, ts)
