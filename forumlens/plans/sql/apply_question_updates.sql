with vu as (select * from question_updates where observed_at is not null and coalesce(answer_count, 0) >= 0 and coalesce(comment_count, 0) >= 0 and coalesce(view_count, 0) >= 0 and coalesce(favorite_count, 0) >= 0), lu as (select * from (select *, row_number() over (partition by question_id order by observed_at desc, ingested_at desc) as rk from vu) where rk = 1), aq as (select q.id, q.creation_date, q.tags, q.title, q.body, case when lu.question_id is not null then lu.answer_count else q.answer_count end as answer_count, case when lu.question_id is not null then lu.accepted_answer_id else q.accepted_answer_id end as accepted_answer_id, q.owner_user_id, case when lu.question_id is not null then lu.score else q.score end as score, case when lu.question_id is not null then lu.comment_count else q.comment_count end as comment_count, case when lu.question_id is not null then lu.view_count else q.view_count end as view_count, case when lu.question_id is not null then lu.favorite_count else q.favorite_count end as favorite_count from (select distinct * from questions) q left join lu on q.id = lu.question_id)
select * from aq
