SELECT coalesce(sum(copies), 0)::BIGINT AS total_rows,
       coalesce(sum(copies) FILTER (
           title IS NOT NULL AND overview IS NOT NULL AND NOT isnan(price) AND movie_id IS NOT NULL
           AND int_budget IS NOT NULL AND int_revenue IS NOT NULL AND int_runtime IS NOT NULL
       ), 0)::BIGINT AS complete_rows,
       count(*) AS distinct_rows,
       count(*) FILTER (int_runtime >= 0) AS runtime_clean,
       count(*) FILTER (int_runtime < 0) AS runtime_quarantined,
       count(*) FILTER (int_runtime IS NULL) AS runtime_undetermined,
       count(*) FILTER (int_budget >= 1000000) AS budget_clean,
       count(*) FILTER (int_budget < 1000000) AS budget_quarantined,
       count(*) FILTER (int_budget IS NULL) AS budget_undetermined
FROM new_documents
