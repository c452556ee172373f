SELECT value, device_id, steps, eventtime, name, p_eventdate FROM raw_readings WHERE device_id IS NOT NULL
UNION ALL
SELECT value, user_device, steps, eventtime, name, p_eventdate
FROM raw_readings JOIN user_rows ON user_id = device_text WHERE device_id IS NULL
