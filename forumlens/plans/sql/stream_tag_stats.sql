with bounds as (select max(year(creation_date)) as max_year from questions), tq as (select distinct id, tags, answer_count, accepted_answer_id from questions where year(creation_date) = (select max_year from bounds) and tags is not null), sc as (select label, count(*)::bigint as questions, sum(answer_count)::bigint as total_answers, count(accepted_answer_id)::bigint as accepted_questions from (select unnest(string_split(tags, '|')) as label, answer_count, accepted_answer_id from tq) group by label)
select 'single' as grain, label, questions, total_answers::double / questions as avg_answers_per_q, total_answers, accepted_questions::double / questions as approved_rate from sc where questions >= 200
