-- All columns but ingesttime and p_ingestdate, which are the time and date of the run.
SELECT 'tracker.example' AS datasource, 'new' AS status, value FROM tracker_raw
