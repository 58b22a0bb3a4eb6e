-- Feedback entries, newest first.
SELECT id, created_at, user_name, page, rating, comment FROM feedback_log ORDER BY id DESC
