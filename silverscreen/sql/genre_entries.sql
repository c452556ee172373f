-- One row per entry of every document's genre list.
SELECT *, entry.id AS entry_id, TRY_CAST(entry.id AS INTEGER) AS genre_id, entry.name AS genre_name,
       nullif(trim(entry.name, ' '), '') AS trimmed_name, title AS movie_title
FROM (SELECT *, unnest(genres) AS entry FROM documents)
