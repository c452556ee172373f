-- The rows of the standing movie bronze table.
SELECT *, arrived AS ingesttime FROM documents WHERE origin = 'bronze'
