with bounds as (select max(year(creation_date)) as max_year from questions), cq as (select distinct id, tags as tag, cast(year(creation_date) as bigint) as yr, answer_count, accepted_answer_id from questions where tags in ('python', 'dbt') and year(creation_date) between (select max_year from bounds) - 9 and (select max_year from bounds)),
cc as (select tag, yr, count(*)::bigint as questions, sum(answer_count)::bigint as total_answers, count(accepted_answer_id)::bigint as acc from cq group by tag, yr), yearly as (select tag, yr, questions, total_answers, total_answers::double / questions as answers_per_question, acc::double / questions as approved_rate from cc),
long as (select tag, yr, 'answers_per_question' as metric, answers_per_question as value from yearly union all select tag, yr, 'approved_rate', approved_rate from yearly),
ends as (select tag, metric, min(yr) as first_yr, max(yr) as last_yr from long group by tag, metric)
select e.tag, e.metric, e.first_yr, e.last_yr, f.value as first_value, l.value as last_value, l.value - f.value as abs_change, case when f.value <> 0 then (l.value - f.value) / f.value end as rel_change from ends e join long f on f.tag = e.tag and f.metric = e.metric and f.yr = e.first_yr join long l on l.tag = e.tag and l.metric = e.metric and l.yr = e.last_yr
