WITH outcomes AS (
    SELECT datasource, 'runtime' AS rule_name, int_runtime >= 0 AS holds FROM bronze
    UNION ALL SELECT datasource, 'budget', int_budget >= 1000000 FROM bronze
    UNION ALL SELECT datasource, 'id', movie_id IS NOT NULL FROM bronze
    UNION ALL SELECT datasource, 'genres', len(genre_ids) > 0 FROM bronze
)
SELECT datasource, rule_name, count(*) FILTER (holds) AS passed, count(*) FILTER (NOT holds) AS failed,
       count(*) FILTER (holds IS NULL) AS undetermined, failed / nullif(passed + failed, 0) AS fail_share
FROM outcomes GROUP BY datasource, rule_name
