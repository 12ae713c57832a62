-- Distinct usable readings with the least trimmed ID, copy count and conflict flag.
WITH parsed AS (
    SELECT ID, Junction, Vehicles, DateTime,
           trim(DateTime, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS txt
    FROM traffic_counts
), typed AS (
    SELECT ID, Junction, Vehicles, DateTime,
           CASE WHEN regexp_full_match(txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(txt, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM parsed
), unused AS (
    SELECT DISTINCT Junction, ts, Vehicles FROM typed WHERE ts IS NOT NULL AND Junction IS NOT NULL
)
, grouped AS (
    SELECT min(trim(ID, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS ID, ts, Junction, Vehicles, count(*) AS copies
    FROM typed WHERE ts IS NOT NULL AND Junction IS NOT NULL
    GROUP BY ts, Junction, Vehicles
)
SELECT ID, ts, Junction, Vehicles, copies, count(*) OVER (PARTITION BY Junction, ts) > 1 AS conflict FROM grouped
