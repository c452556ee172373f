-- The distinct delivered documents.
SELECT DISTINCT ON (movies) * FROM delivered
