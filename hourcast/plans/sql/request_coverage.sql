-- Each request's parsed time, status against the junction's last hour, step and repeat flag.
WITH parsed AS (
    SELECT ID, Junction, Vehicles, DateTime,
           trim(DateTime, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS txt
    FROM traffic_counts
), typed AS (
    SELECT ID, Junction, Vehicles, DateTime,
           CASE WHEN regexp_full_match(txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(txt, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM parsed
), readings AS (
    SELECT DISTINCT Junction, ts, Vehicles FROM typed WHERE ts IS NOT NULL AND Junction IS NOT NULL
), hourly AS (
    SELECT Junction, date_trunc('hour', ts) AS ts, CAST(sum(Vehicles) AS BIGINT) AS Vehicles, count(*) AS readings
    FROM readings GROUP BY 1, 2
), model AS (
    SELECT Junction, ts, Vehicles FROM hourly WHERE Vehicles IS NOT NULL
)
, ends AS (SELECT Junction, max(ts) AS last_ts FROM model GROUP BY 1),
req AS (
    SELECT ID, Junction,
           CASE WHEN regexp_full_match(trim(Datetime, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(trim(Datetime, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM forecast_requests
), checked AS (
    SELECT r.ID, r.Junction, r.ts,
           CASE WHEN r.ts IS NULL THEN 'no_time' WHEN r.Junction IS NULL THEN 'no_junction'
                WHEN e.last_ts IS NULL THEN 'unknown_junction'
                WHEN minute(r.ts) <> 0 OR second(r.ts) <> 0 THEN 'off_hour'
                WHEN r.ts <= e.last_ts THEN 'not_future' ELSE 'ok' END AS status,
           e.last_ts
    FROM req r LEFT JOIN ends e USING (Junction)
)
SELECT ID, Junction, ts, status,
       CASE WHEN status = 'ok' THEN CAST(epoch(ts - last_ts) / 3600 AS INTEGER) END AS step,
       CASE WHEN Junction IS NOT NULL AND ts IS NOT NULL THEN count(*) OVER (PARTITION BY Junction, ts) > 1 ELSE false END AS duplicate
FROM checked
