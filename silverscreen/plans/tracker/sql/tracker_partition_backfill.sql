WITH marked AS (
    SELECT *, bool_or(status = 'new') OVER (PARTITION BY p_eventdate) AS rebuilt,
           row_number() OVER (PARTITION BY value) = 1 AS first_copy
    FROM bronze_readings WHERE device_id IS NOT NULL AND status IN ('loaded', 'new')
)
SELECT p_eventdate, rebuilt, count(*) FILTER (status = 'loaded') AS rows_before,
       count(*) FILTER (first_copy OR NOT rebuilt) AS rows_after,
       (sum(steps) FILTER (first_copy OR NOT rebuilt))::BIGINT AS steps_after
FROM marked GROUP BY p_eventdate, rebuilt
