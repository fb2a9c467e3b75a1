with bounds as (select max(year(creation_date)) as max_year from questions), tq as (select distinct id, tags, answer_count, accepted_answer_id from questions where year(creation_date) = (select max_year from bounds) and tags is not null), sc as (select label, count(*)::bigint as questions, sum(answer_count)::bigint as total_answers, count(accepted_answer_id)::bigint as accepted_questions from (select unnest(string_split(tags, '|')) as label, answer_count, accepted_answer_id from tq) group by label),
cand as (select label, questions, case when (questions) = 0 then null else cast(sign(total_answers) * ((2 * abs(cast(total_answers as hugeint)) * 1000 + (questions)) // (2 * cast(questions as hugeint))) as double) / 1000 end as apq, case when (questions) = 0 then null else cast(sign(accepted_questions) * ((2 * abs(cast(accepted_questions as hugeint)) * 10000 + (questions)) // (2 * cast(questions as hugeint))) as double) / 10000 end as apr from sc where questions >= 200),
long as (select label, questions, 'avg_answers_per_q' as metric, apq as value from cand where apq is not null union all select label, questions, 'approved_rate', apr from cand where apr is not null),
ranked as (select metric, 'top' as direction, cast(row_number() over (partition by metric order by value desc, label) as bigint) as rank, label, questions, value from long union all select metric, 'bottom', cast(row_number() over (partition by metric order by value asc, label) as bigint), label, questions, value from long)
select metric, direction, rank, label, questions, value from ranked where rank <= 5
