SELECT id, title, runtime, expected_status, count(*) AS copies, count(*) FILTER (status = 'new') AS new_rows,
       count(*) FILTER (status NOT IN ('new', expected_status)) AS wrong_rows,
       if(wrong_rows > 0, 'wrong', 'partly_done') AS finding
FROM (
    SELECT *, CASE WHEN int_runtime IS NULL THEN 'new' WHEN int_runtime < 0 THEN 'quarantined' ELSE 'loaded' END
              AS expected_status
    FROM bronze
)
GROUP BY movies, id, title, runtime, expected_status
HAVING wrong_rows > 0 OR (new_rows > 0 AND new_rows < copies)
