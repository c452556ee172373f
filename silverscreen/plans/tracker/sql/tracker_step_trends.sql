WITH days AS (
    SELECT device_id, p_eventdate, sum(steps)::BIGINT AS total_steps
    FROM (SELECT DISTINCT value, device_id, p_eventdate, steps FROM bronze_readings)
    WHERE device_id IS NOT NULL AND p_eventdate IS NOT NULL AND steps >= 0
    GROUP BY device_id, p_eventdate
)
SELECT *, (p_eventdate - lag(p_eventdate) OVER history)::INTEGER AS days_since_previous,
       total_steps - lag(total_steps) OVER history AS steps_change,
       avg(total_steps) OVER (history RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS week_mean
FROM days
WINDOW history AS (PARTITION BY device_id ORDER BY p_eventdate)
