SELECT file_name,
       CASE WHEN NOT picked THEN 'skipped' WHEN NOT readable THEN 'corrupt'
            WHEN len(elements) > 0 THEN 'accepted' ELSE 'empty' END AS verdict,
       strlen(content) AS size_bytes, if(verdict = 'accepted', len(elements), 0) AS records
FROM landing_files
