WITH candidates AS (
    SELECT id, title, budget, revenue, runtime, price, ingesttime AS as_of, false AS is_update FROM current_movies
    UNION ALL
    SELECT id, title, budget, revenue, runtime, price, sent_at, true FROM feed_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, line_id DESC) = 1
)
SELECT id, title, budget, revenue, runtime, price, as_of,
       CASE WHEN count(*) OVER (PARTITION BY id) = 1 THEN if(is_update, 'inserted', 'untouched')
            ELSE if(is_update, 'updated', 'stale') END AS outcome
FROM candidates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY as_of DESC, is_update) = 1
