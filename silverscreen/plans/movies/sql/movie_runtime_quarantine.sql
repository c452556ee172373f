SELECT movie_id, title, runtime AS raw_runtime,
       CASE WHEN int_runtime < 0 THEN 'quarantined' ELSE 'undetermined' END AS verdict, copies
FROM new_documents WHERE int_runtime < 0 OR int_runtime IS NULL
