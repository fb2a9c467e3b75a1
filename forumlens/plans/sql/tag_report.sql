with bounds as (select max(year(creation_date)) as max_year from questions), tq as (select distinct id, tags, answer_count, accepted_answer_id from questions where year(creation_date) = (select max_year from bounds) and tags is not null), sc as (select label, count(*)::bigint as questions, sum(answer_count)::bigint as total_answers, count(accepted_answer_id)::bigint as accepted_questions from (select unnest(string_split(tags, '|')) as label, answer_count, accepted_answer_id from tq) group by label), pc as (select t1 || ' + ' || t2 as label, t1, t2, count(*)::bigint as questions, sum(answer_count)::bigint as total_answers, count(accepted_answer_id)::bigint as accepted_questions from (select a.t1, b.t2, answer_count, accepted_answer_id from (select id, answer_count, accepted_answer_id, unnest(string_split(tags, '|')) as t1 from tq) a join (select id, unnest(string_split(tags, '|')) as t2 from tq) b using (id) where a.t1 < b.t2) group by t1, t2)
select 'single' as grain, label, questions, case when (questions) = 0 then null else cast(sign(total_answers) * ((2 * abs(cast(total_answers as hugeint)) * 1000 + (questions)) // (2 * cast(questions as hugeint))) as double) / 1000 end as avg_answers_per_q, total_answers, case when (questions) = 0 then null else cast(sign(accepted_questions) * ((2 * abs(cast(accepted_questions as hugeint)) * 10000 + (questions)) // (2 * cast(questions as hugeint))) as double) / 10000 end as approved_rate from sc where questions >= 200
union all
select 'combo' as grain, label, questions, case when (questions) = 0 then null else cast(sign(total_answers) * ((2 * abs(cast(total_answers as hugeint)) * 1000 + (questions)) // (2 * cast(questions as hugeint))) as double) / 1000 end as avg_answers_per_q, total_answers, case when (questions) = 0 then null else cast(sign(accepted_questions) * ((2 * abs(cast(accepted_questions as hugeint)) * 10000 + (questions)) // (2 * cast(questions as hugeint))) as double) / 10000 end as approved_rate from pc where questions >= 50
order by approved_rate desc nulls last, avg_answers_per_q desc nulls last, grain, label
