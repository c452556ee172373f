-- Every tracker message, standing or waiting, with the fields of its reading.
SELECT *, body IS NOT NULL AS readable, body ->> '$.name' AS name, body ->> '$.device_id' AS device_text,
       CASE WHEN regexp_full_match(device_text, ' *[+-]?[0-9]+ *') THEN TRY_CAST(device_text AS INTEGER) END AS device_id,
       CASE WHEN json_type(body, '$.steps') LIKE '%BIGINT' THEN TRY_CAST(body ->> '$.steps' AS INTEGER) END AS steps,
       CASE WHEN json_type(body, '$.day') LIKE '%BIGINT' THEN TRY_CAST(body ->> '$.day' AS INTEGER) END AS sent_day,
       CASE WHEN json_type(body, '$.month') LIKE '%BIGINT' THEN TRY_CAST(body ->> '$.month' AS INTEGER) END AS sent_month,
       CASE WHEN json_type(body, '$.hour') LIKE '%BIGINT' THEN TRY_CAST(body ->> '$.hour' AS INTEGER) END AS sent_hour,
       TRY_CAST(clock.wall AS TIMESTAMP) - to_minutes(
           CASE clock.sign WHEN '-' THEN -1 ELSE 1 END
           * (60 * coalesce(TRY_CAST(clock.hours AS INTEGER), 0) + coalesce(TRY_CAST(clock.minutes AS INTEGER), 0))
       ) AS eventtime,
       eventtime::DATE AS p_eventdate
FROM (
    SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS body,
           regexp_extract(
               body ->> '$.time',
               '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d)(?::?(\d\d))?)?$',
               ['wall', 'sign', 'hours', 'minutes']
           ) AS clock
    FROM (
        SELECT 'bronze' AS origin, * REPLACE (make_timestamp(epoch_us(ingesttime)) AS ingesttime) FROM tracker_bronze
        UNION ALL BY NAME
        SELECT 'raw' AS origin, * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM tracker_raw
    )
)
