SELECT movie_id, title, 'runtime' AS field_name, runtime::DOUBLE AS raw_value,
       (abs_runtime + 30) // 60 AS repaired_value
FROM new_documents WHERE abs_runtime BETWEEN 1001 AND 60000
UNION ALL
SELECT movie_id, title, 'budget', budget, round(budget * 1000000)::INTEGER
FROM new_documents WHERE budget > 0 AND budget < 1000
