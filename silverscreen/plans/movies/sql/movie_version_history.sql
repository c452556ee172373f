WITH marked AS (
    SELECT *, movies IS DISTINCT FROM lag(movies) OVER (PARTITION BY id ORDER BY sent_at, line_id) AS is_start
    FROM feed_updates
), numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY id ORDER BY sent_at, line_id)::BIGINT AS version_no FROM marked
)
SELECT id, version_no, title, budget, revenue, runtime, price, count(*) AS deliveries, min(sent_at) AS valid_from,
       lead(min(sent_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to
FROM numbered
GROUP BY id, version_no, title, budget, revenue, runtime, price
