-- The elements of all readable deliveries.
SELECT * FROM documents WHERE origin = 'file'
