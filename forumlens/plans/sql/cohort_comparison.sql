with bounds as (select max(year(creation_date)) as max_year from questions), cq as (select distinct id, tags as tag, cast(year(creation_date) as bigint) as yr, answer_count, accepted_answer_id from questions where tags in ('python', 'dbt') and year(creation_date) between (select max_year from bounds) - 9 and (select max_year from bounds)),
cc as (select tag, yr, count(*)::bigint as questions, sum(answer_count)::bigint as total_answers, count(accepted_answer_id)::bigint as acc from cq group by tag, yr), yearly as (select tag, yr, questions, total_answers, total_answers::double / questions as answers_per_question, acc::double / questions as approved_rate from cc)
select l.yr, l.answers_per_question as left_apq, r.answers_per_question as right_apq, l.answers_per_question - r.answers_per_question as apq_gap, l.approved_rate as left_approved, r.approved_rate as right_approved, l.approved_rate - r.approved_rate as approved_gap, case when l.answers_per_question - r.answers_per_question is null or l.approved_rate - r.approved_rate is null then null else (l.answers_per_question - r.answers_per_question > 0 and l.approved_rate - r.approved_rate > 0) end as left_leads_both from yearly l join yearly r on l.yr = r.yr and l.tag = 'python' and r.tag = 'dbt'
