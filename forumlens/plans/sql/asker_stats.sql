with q as (select distinct id, owner_user_id, creation_date, answer_count, accepted_answer_id from questions where owner_user_id is not null),
a as (select owner_user_id, count(*)::bigint as questions, count(*) filter (where answer_count > 0)::bigint as answered, count(accepted_answer_id)::bigint as accepted, min(creation_date) as first_question, max(creation_date) as last_question from q group by owner_user_id)
select a.owner_user_id, a.questions, a.answered, a.accepted, a.answered::double / a.questions as answer_rate, a.accepted::double / a.questions as accepted_rate, a.first_question, a.last_question, u.reputation from a left join users u on a.owner_user_id = u.id
