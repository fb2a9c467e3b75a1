select id, creation_date, tags, title, body, answer_count, accepted_answer_id, owner_user_id, score, comment_count, view_count, favorite_count from questions where list_contains(string_split(tags, '|'), 'dbt')
