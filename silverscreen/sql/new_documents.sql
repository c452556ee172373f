-- The distinct documents among the new bronze rows, with their number of copies.
SELECT DISTINCT ON (movies) *, count(*) OVER (PARTITION BY movies) AS copies FROM bronze WHERE status = 'new'
