WITH owned AS (
    SELECT value, device_id, steps, p_eventdate FROM bronze_readings
    UNION
    SELECT value, user_device, steps, p_eventdate
    FROM bronze_readings JOIN user_rows ON user_id = device_text WHERE device_id IS NULL
)
SELECT device_id, p_eventdate, count(*) AS readings, sum(steps)::BIGINT AS total_steps, avg(steps) AS mean_steps,
       max(steps) AS max_steps, stddev_samp(steps) AS stddev_steps
FROM owned WHERE device_id IS NOT NULL AND p_eventdate IS NOT NULL AND steps >= 0
GROUP BY device_id, p_eventdate
