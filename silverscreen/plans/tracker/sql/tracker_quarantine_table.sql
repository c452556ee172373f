SELECT value, device_text AS device_id, steps, eventtime, name, p_eventdate
FROM bronze_readings AS r WHERE status = 'new' AND r.device_id IS NULL
