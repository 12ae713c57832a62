-- Ten row lags of each junction's model series, rows lacking any lag dropped.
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
, lagged AS (
    SELECT Junction, ts, Vehicles,
           lag(Vehicles, 1) OVER w AS lag_1,
           lag(Vehicles, 2) OVER w AS lag_2,
           lag(Vehicles, 3) OVER w AS lag_3,
           lag(Vehicles, 4) OVER w AS lag_4,
           lag(Vehicles, 5) OVER w AS lag_5,
           lag(Vehicles, 6) OVER w AS lag_6,
           lag(Vehicles, 7) OVER w AS lag_7,
           lag(Vehicles, 8) OVER w AS lag_8,
           lag(Vehicles, 9) OVER w AS lag_9,
           lag(Vehicles, 10) OVER w AS lag_10
    FROM model WINDOW w AS (PARTITION BY Junction ORDER BY ts)
)
SELECT * FROM lagged WHERE lag_10 IS NOT NULL
