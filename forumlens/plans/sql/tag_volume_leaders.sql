with bounds as (select max(year(creation_date)) as max_year from questions), tq as (select distinct id, tags, answer_count, accepted_answer_id from questions where year(creation_date) = (select max_year from bounds) and tags is not null), sc as (select label, count(*)::bigint as questions, sum(answer_count)::bigint as total_answers, count(accepted_answer_id)::bigint as accepted_questions from (select unnest(string_split(tags, '|')) as label, answer_count, accepted_answer_id from tq) group by label)
select * from (select cast(row_number() over (order by total_answers desc, label) as bigint) as rank, label, total_answers, questions, case when (questions) = 0 then null else cast(sign(accepted_questions) * ((2 * abs(cast(accepted_questions as hugeint)) * 10000 + (questions)) // (2 * cast(questions as hugeint))) as double) / 10000 end as approved_rate from sc where questions >= 200 and total_answers is not null) where rank <= 5
