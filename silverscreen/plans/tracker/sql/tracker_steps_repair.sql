WITH merged AS (
    SELECT device_id, eventtime, max(steps) AS raw_steps, CASE WHEN max(steps) >= 0 THEN max(steps) END AS valid_steps
    FROM bronze_readings WHERE device_id IS NOT NULL AND eventtime IS NOT NULL
    GROUP BY device_id, eventtime
)
SELECT device_id, eventtime, raw_steps, list_avg([
           last_value(valid_steps IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY eventtime),
           last_value(valid_steps IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY eventtime DESC)
       ]) AS repaired_steps
FROM merged
QUALIFY valid_steps IS NULL
