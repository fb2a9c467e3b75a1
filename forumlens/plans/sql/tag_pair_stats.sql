with bounds as (select max(year(creation_date)) as max_year from questions), tq as (select distinct id, tags, answer_count, accepted_answer_id from questions where year(creation_date) = (select max_year from bounds) and tags is not null), pc as (select t1 || ' + ' || t2 as label, t1, t2, count(*)::bigint as questions, sum(answer_count)::bigint as total_answers, count(accepted_answer_id)::bigint as accepted_questions from (select a.t1, b.t2, answer_count, accepted_answer_id from (select id, answer_count, accepted_answer_id, unnest(string_split(tags, '|')) as t1 from tq) a join (select id, unnest(string_split(tags, '|')) as t2 from tq) b using (id) where a.t1 < b.t2) group by t1, t2)
select 'combo' as grain, label, questions, total_answers::double / questions as avg_answers_per_q, total_answers, accepted_questions::double / questions as approved_rate from pc where questions >= 50
