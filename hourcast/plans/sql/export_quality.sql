-- Per junction: rows, unusable times, missing counts, distinct readings, merged copies and conflicting instants.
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
)
, per_row AS (
    SELECT Junction, count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS bad_time,
           count(*) FILTER (WHERE Vehicles IS NULL) AS null_vehicles,
           count(*) FILTER (WHERE ts IS NOT NULL AND Junction IS NOT NULL) AS usable
    FROM typed GROUP BY Junction
), per_instant AS (SELECT Junction, ts, count(*) AS n FROM readings GROUP BY 1, 2),
per_junction AS (SELECT Junction, sum(n) AS readings, count(*) FILTER (WHERE n > 1) AS conflict_instants FROM per_instant GROUP BY 1)
SELECT r.Junction, r.rows, r.bad_time, r.null_vehicles, CAST(coalesce(j.readings, 0) AS BIGINT) AS readings,
       CAST(r.usable - coalesce(j.readings, 0) AS BIGINT) AS copy_rows, coalesce(j.conflict_instants, 0) AS conflict_instants
FROM per_row r LEFT JOIN per_junction j ON r.Junction IS NOT DISTINCT FROM j.Junction
