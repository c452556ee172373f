-- All columns but ingesttime, which is the time of the batch.
SELECT file_name, record_no::INTEGER AS element_no, id, title, budget, runtime,
       'landing.example' AS datasource, 'new' AS status
FROM delivered
