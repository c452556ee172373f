WITH days AS (
    SELECT ingesttime::DATE AS ingest_date, count(*) AS bronze_rows,
           count(*) FILTER (is_first AND int_runtime >= 0) AS clean,
           count(*) FILTER (is_first AND int_runtime < 0) AS quarantined,
           count(*) FILTER (is_first AND int_runtime IS NULL) AS undetermined,
           count(*) FILTER (NOT is_first) AS repeats
    FROM (SELECT *, row_number() OVER (PARTITION BY movies ORDER BY ingesttime) = 1 AS is_first FROM bronze)
    GROUP BY ingest_date
)
SELECT *, sum(clean + quarantined) OVER (ORDER BY ingest_date)::BIGINT AS silver_rows_to_date FROM days
