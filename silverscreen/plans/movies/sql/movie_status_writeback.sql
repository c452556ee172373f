SELECT datasource, ingesttime, id, title, runtime,
       CASE WHEN int_runtime IS NULL OR NOT bool_or(status = 'new') OVER (PARTITION BY movies) THEN status
            WHEN int_runtime >= 0 THEN 'loaded' ELSE 'quarantined' END AS status
FROM bronze
