SELECT line_id, CASE WHEN NOT readable THEN 'corrupt' WHEN doc IS NULL THEN 'no_document' ELSE 'accepted' END AS verdict,
       id, title, budget, revenue, runtime, price, originallanguage, len(genres)::INTEGER AS genre_count
FROM feed_lines LEFT JOIN documents ON origin = 'line' AND record_no = line_id
