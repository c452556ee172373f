-- Every line of the update feed: whether it can be read, and its document as JSON.
SELECT line_id, make_timestamp(epoch_us(sent_at)) AS sent_at, body IS NOT NULL AS readable,
       CASE WHEN json_type(body, '$.movies') = 'OBJECT' THEN json_extract(body, '$.movies') END AS doc
FROM (
    SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS body
    FROM movie_lines
)
