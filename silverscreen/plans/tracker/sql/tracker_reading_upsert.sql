WITH target AS (
    SELECT * FROM bronze_readings WHERE device_id IS NOT NULL AND eventtime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, eventtime ORDER BY ingesttime DESC, value DESC) = 1
), changes AS (
    SELECT * FROM raw_readings WHERE device_id IS NOT NULL AND eventtime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, eventtime ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT device_id, eventtime,
       if(c.value IS NULL, t.steps, c.steps) AS steps, if(c.value IS NULL, t.name, c.name) AS name,
       CASE WHEN t.value IS NULL THEN 'inserted' WHEN t.value <> c.value THEN 'updated' ELSE 'unchanged' END AS outcome
FROM target AS t FULL JOIN changes AS c USING (device_id, eventtime)
