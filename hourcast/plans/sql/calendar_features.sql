-- Hour, day of week (Sunday 1), month and year of every model-series row.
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
SELECT Junction, ts, Vehicles, CAST(hour(ts) AS INTEGER) AS hour, CAST(dayofweek(ts) + 1 AS INTEGER) AS dayofweek,
       CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year
FROM model
