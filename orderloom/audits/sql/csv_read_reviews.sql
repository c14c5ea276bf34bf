-- The readable reviews, typed.
SELECT record_id, fields[1] AS review_id, fields[2] AS order_id,
    try_cast(fields[3] AS INT) AS review_score,
    fields[4] AS review_comment_title, fields[5] AS review_comment_message,
    try_cast(trim(fields[6]) AS TIMESTAMP) AS review_creation_date,
    try_cast(trim(fields[7]) AS TIMESTAMP) AS review_answer_timestamp
FROM csv_verdicts
WHERE table_name = 'reviews' AND readable
