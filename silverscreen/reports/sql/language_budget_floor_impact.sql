SELECT language_code, count(*) AS document_count, count(*) FILTER (int_budget IS NULL) AS undetermined,
       count(*) FILTER (int_budget < 1000000) AS raised,
       coalesce(sum(int_budget), 0)::BIGINT AS budget_before, coalesce(sum(floored_budget), 0)::BIGINT AS budget_after
FROM (
    SELECT unnest(['ALL', coalesce(nullif(lower(trim(originallanguage, ' ')), ''), 'unknown')]) AS language_code, *
    FROM new_documents
)
GROUP BY language_code
