WITH judged AS (
    SELECT *, device_text IS NULL
              OR EXISTS (SELECT 1 FROM user_rows WHERE user_id = device_text)
              OR EXISTS (SELECT 1 FROM user_rows WHERE user_id IS NOT NULL AND user_device = device_id) AS stays
    FROM bronze_readings
)
SELECT table_name, partition_date, count(*) AS rows_before, count(*) FILTER (NOT stays) AS rows_erased,
       count(*) FILTER (stays) AS rows_after
FROM (
    SELECT 'bronze' AS table_name, p_ingestdate AS partition_date, stays FROM judged
    UNION ALL SELECT 'silver', p_eventdate, stays FROM judged WHERE device_id IS NOT NULL
)
GROUP BY ALL
