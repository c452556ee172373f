SELECT file_name, count(*) AS records, count(*) FILTER (int_runtime >= 0) AS loaded,
       count(*) FILTER (int_runtime < 0) AS quarantined, count(*) FILTER (int_runtime IS NULL) AS undecided,
       count(*) FILTER (is_first) AS first_seen
FROM (SELECT *, row_number() OVER (PARTITION BY movies ORDER BY file_name) = 1 AS is_first FROM delivered)
GROUP BY file_name
