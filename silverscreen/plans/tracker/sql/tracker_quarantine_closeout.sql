SELECT value, ingesttime, if(devices = 1, 'repaired', 'quarantined') AS status,
       CASE WHEN NOT readable THEN 'unreadable' WHEN device_text IS NULL THEN 'no_id'
            WHEN user_id IS NULL THEN 'unknown_user' WHEN devices = 0 THEN 'no_device'
            WHEN devices > 1 THEN 'ambiguous' END AS reason,
       only_device AS device_id
FROM bronze_readings AS r LEFT JOIN user_devices ON user_id = device_text
WHERE r.status = 'quarantined'
