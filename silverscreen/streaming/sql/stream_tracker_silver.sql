SELECT DISTINCT message_id,
       CASE WHEN r.device_id IS NOT NULL THEN 'clean' WHEN devices = 1 THEN 'repaired' ELSE 'quarantined' END AS route,
       coalesce(r.device_id, only_device) AS device_id, steps, eventtime, p_eventdate
FROM raw_readings AS r LEFT JOIN user_devices ON user_id = device_text
