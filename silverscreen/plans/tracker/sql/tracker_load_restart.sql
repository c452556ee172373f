SELECT device_id, p_eventdate, count(*) AS readings, sum(steps)::BIGINT AS steps
FROM bronze_readings WHERE status = 'new' AND device_id IS NOT NULL
GROUP BY device_id, p_eventdate
