SELECT user_id,
       CASE WHEN devices = 0 THEN 'no_device' WHEN devices > 1 THEN 'several_devices' ELSE 'repeated' END AS problem,
       lookup_rows, devices,
       (SELECT count(*) FROM bronze_readings WHERE status IN ('new', 'quarantined') AND device_text = user_id)
           AS waiting_readings
FROM user_devices WHERE devices <> 1 OR lookup_rows > 1
