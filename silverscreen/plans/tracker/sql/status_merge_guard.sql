SELECT value, count(*) FILTER (status = 'new') AS source_rows, count(*) AS target_rows,
       min(ingesttime) AS first_ingested, max(ingesttime) AS last_ingested
FROM bronze_readings WHERE value IS NOT NULL
GROUP BY value HAVING source_rows > 1
