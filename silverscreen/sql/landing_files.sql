-- Every landing file: whether it is a delivery, whether it can be read, and its list of documents.
SELECT file_name, make_timestamp(epoch_us(modified_at)) AS modified_at, content,
       contains(file_name, 'movie_') AS picked, body IS NOT NULL AS readable,
       CASE WHEN json_type(body, '$.movie') = 'ARRAY' THEN json_extract(body, '$.movie[*]') END AS elements
FROM (
    SELECT *, CASE WHEN json_valid(content) THEN CASE WHEN json_type(content) = 'OBJECT' THEN content END END AS body
    FROM movie_files
)
