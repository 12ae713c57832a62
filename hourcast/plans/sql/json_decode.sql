-- Each feed line's four observation fields, typed but not validated.
WITH lines AS (
    SELECT session_id, line_no, received_at, value,
           regexp_full_match(value, '[ \t\n\r\f' || chr(11) || ']*') AS blank,
           json_valid(value) AS valid,
           CASE WHEN json_valid(value) THEN value END AS jv
    FROM feed_lines
), typed AS (
    SELECT *,
           json_type(jv) AS top,
           json_type(CASE WHEN json_type(jv) = 'OBJECT' THEN jv END, '$.ID') AS id_t,
           json_type(CASE WHEN json_type(jv) = 'OBJECT' THEN jv END, '$.DateTime') AS dt_t,
           json_type(CASE WHEN json_type(jv) = 'OBJECT' THEN jv END, '$.Junction') AS j_t,
           json_type(CASE WHEN json_type(jv) = 'OBJECT' THEN jv END, '$.Vehicles') AS v_t
    FROM lines
), fields AS (
    SELECT *,
           CASE WHEN id_t = 'VARCHAR' THEN json_extract_string(jv, '$.ID') END AS id_s,
           CASE WHEN dt_t = 'VARCHAR' THEN trim(json_extract_string(jv, '$.DateTime'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS dt_s,
           CASE WHEN j_t IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(jv, '$.Junction') AS BIGINT) END AS j_i,
           CASE WHEN v_t IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(jv, '$.Vehicles') AS INTEGER) END AS v_i
    FROM typed
), decided AS (
    SELECT *,
           CASE WHEN regexp_full_match(dt_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(dt_s, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
           CASE WHEN blank THEN NULL
                WHEN NOT valid THEN 'not_json'
                WHEN top <> 'OBJECT' THEN 'not_object'
                WHEN (id_t IS NOT NULL AND id_t NOT IN ('VARCHAR', 'NULL'))
                  OR (j_t IS NOT NULL AND j_t <> 'NULL' AND j_i IS NULL)
                  OR (v_t IS NOT NULL AND v_t <> 'NULL' AND v_i IS NULL) THEN 'bad_type'
                WHEN j_t IS NULL OR j_t = 'NULL' THEN 'no_key'
                WHEN ts IS NULL THEN 'no_time'
           END AS reason
    FROM fields
)
SELECT session_id, line_no, coalesce(top = 'OBJECT', false) AS parsed,
       id_s AS ID,
       CASE WHEN dt_t = 'VARCHAR' THEN json_extract_string(jv, '$.DateTime') END AS DateTime,
       j_i AS Junction, v_i AS Vehicles
FROM decided
