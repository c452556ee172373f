SELECT device_id, eventtime, steps, avg(steps) OVER the_rest AS usual_steps
FROM (
    SELECT DISTINCT device_id, eventtime, steps FROM bronze_readings
    WHERE device_id IS NOT NULL AND eventtime IS NOT NULL AND steps >= 0
)
WINDOW the_rest AS (PARTITION BY device_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(*) OVER the_rest >= 5 AND steps * count(*) OVER the_rest > 10 * sum(steps) OVER the_rest
