SELECT date_trunc('hour', eventtime) AS hour_start, count(*) AS readings, count(DISTINCT device_id) AS devices,
       sum(steps)::BIGINT AS total_steps, max(steps) AS max_steps
FROM (SELECT DISTINCT value, device_id, eventtime, steps FROM raw_readings)
WHERE device_id IS NOT NULL AND eventtime IS NOT NULL AND steps >= 0
GROUP BY hour_start
