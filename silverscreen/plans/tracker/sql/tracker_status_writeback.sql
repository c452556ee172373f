SELECT datasource, ingesttime,
       CASE WHEN value IS NULL OR NOT bool_or(status = 'new') OVER (PARTITION BY value) THEN status
            WHEN device_id IS NULL THEN 'quarantined' ELSE 'loaded' END AS status,
       value, p_ingestdate
FROM bronze_readings
