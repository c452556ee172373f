SELECT value, user_device AS device_id, steps, eventtime, name, p_eventdate
FROM bronze_readings JOIN user_rows ON user_id = device_text WHERE status = 'quarantined'
