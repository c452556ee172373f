SELECT id, line_id, sent_at, title, budget, revenue, runtime, price, count(*) OVER (PARTITION BY id) AS deliveries
FROM feed_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, line_id DESC) = 1
