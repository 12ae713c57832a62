-- Reporting period, presence and registration per junction seen in the series or the registry.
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
, stats AS (
    SELECT Junction, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS present_hours,
           count(*) FILTER (WHERE Vehicles IS NULL) AS null_hours
    FROM hourly GROUP BY 1
), everyone AS (SELECT Junction FROM stats UNION SELECT junction_id FROM junctions)
SELECT e.Junction, s.first_ts, s.last_ts,
       coalesce(CAST(epoch(s.last_ts - s.first_ts) / 3600 + 1 AS BIGINT), 0) AS span_hours,
       coalesce(s.present_hours, 0) AS present_hours, coalesce(s.null_hours, 0) AS null_hours,
       s.present_hours / (epoch(s.last_ts - s.first_ts) / 3600 + 1) AS completeness,
       e.Junction IN (SELECT junction_id FROM junctions) AS registered,
       s.Junction IS NOT NULL AS reporting
FROM everyone e LEFT JOIN stats s USING (Junction)
