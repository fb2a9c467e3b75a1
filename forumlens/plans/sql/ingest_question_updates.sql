with vu as (select * from question_updates where observed_at is not null and coalesce(answer_count, 0) >= 0 and coalesce(comment_count, 0) >= 0 and coalesce(view_count, 0) >= 0 and coalesce(favorite_count, 0) >= 0)
select distinct question_id, observed_at, answer_count, accepted_answer_id, score, comment_count, view_count, favorite_count, ingested_at from vu
