-- Feedback renumbered by creation time.
SELECT row_number() OVER (ORDER BY created_at, id)::BIGINT AS id, created_at, user_name, page, rating, comment
FROM feedback_log ORDER BY id
