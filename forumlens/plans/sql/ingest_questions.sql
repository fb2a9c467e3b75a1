select distinct id, creation_date, tags, title, body, answer_count, accepted_answer_id, owner_user_id, score, comment_count, view_count, favorite_count from questions where creation_date is not null and coalesce(answer_count, 0) >= 0 and coalesce(comment_count, 0) >= 0 and coalesce(view_count, 0) >= 0
