with bounds as (select max(year(creation_date)) as max_year from questions), cq as (select distinct id, tags as tag, cast(year(creation_date) as bigint) as yr, answer_count, accepted_answer_id from questions where tags in ('python', 'dbt') and year(creation_date) between (select max_year from bounds) - 9 and (select max_year from bounds)),
cc as (select tag, yr, count(*)::bigint as questions, sum(answer_count)::bigint as total_answers, count(accepted_answer_id)::bigint as acc from cq group by tag, yr),
lagged as (select *, lag(total_answers) over w as pt, lag(questions) over w as pq, lag(acc) over w as pa from cc window w as (partition by tag order by yr))
select tag, yr, questions, case when (questions) = 0 then null else cast(sign(total_answers) * ((2 * abs(cast(total_answers as hugeint)) * 10000 + (questions)) // (2 * cast(questions as hugeint))) as double) / 10000 end as answers_per_question, case when (questions) = 0 then null else cast(sign(acc) * ((2 * abs(cast(acc as hugeint)) * 10000 + (questions)) // (2 * cast(questions as hugeint))) as double) / 10000 end as approved_rate, case when ((cast(questions as hugeint) * pq)) = 0 then null else cast(sign((cast(total_answers as hugeint) * pq - cast(pt as hugeint) * questions)) * ((2 * abs(cast((cast(total_answers as hugeint) * pq - cast(pt as hugeint) * questions) as hugeint)) * 10000 + ((cast(questions as hugeint) * pq))) // (2 * cast((cast(questions as hugeint) * pq) as hugeint))) as double) / 10000 end as apq_yoy_delta, case when ((cast(questions as hugeint) * pq)) = 0 then null else cast(sign((cast(acc as hugeint) * pq - cast(pa as hugeint) * questions)) * ((2 * abs(cast((cast(acc as hugeint) * pq - cast(pa as hugeint) * questions) as hugeint)) * 10000 + ((cast(questions as hugeint) * pq))) // (2 * cast((cast(questions as hugeint) * pq) as hugeint))) as double) / 10000 end as approved_yoy_delta from lagged order by tag, yr
