-- The feed lines that carry a document with an id.
SELECT *, record_no AS line_id, arrived AS sent_at FROM documents WHERE origin = 'line' AND id IS NOT NULL
