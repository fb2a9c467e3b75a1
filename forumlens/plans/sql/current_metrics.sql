with vu as (select * from question_updates where observed_at is not null and coalesce(answer_count, 0) >= 0 and coalesce(comment_count, 0) >= 0 and coalesce(view_count, 0) >= 0 and coalesce(favorite_count, 0) >= 0), lu as (select * from (select *, row_number() over (partition by question_id order by observed_at desc, ingested_at desc) as rk from vu) where rk = 1)
select question_id, observed_at, ingested_at, answer_count, accepted_answer_id, score, comment_count, view_count, favorite_count from lu
