SELECT value, device_id, steps, eventtime, name, p_eventdate
FROM bronze_readings WHERE status = 'new' AND device_id IS NOT NULL
