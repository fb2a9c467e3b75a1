with bounds as (select max(year(creation_date)) as max_year from questions)
select id, creation_date, tags, title, body, answer_count, accepted_answer_id, owner_user_id, score, comment_count, view_count, favorite_count from questions where year(creation_date) = (select max_year from bounds)
