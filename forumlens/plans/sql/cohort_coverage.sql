with bounds as (select max(year(creation_date)) as max_year from questions), cq as (select distinct id, tags as tag, cast(year(creation_date) as bigint) as yr, answer_count, accepted_answer_id from questions where tags in ('python', 'dbt') and year(creation_date) between (select max_year from bounds) - 9 and (select max_year from bounds)),
cc as (select tag, yr, count(*)::bigint as questions, sum(answer_count)::bigint as total_answers, count(accepted_answer_id)::bigint as acc from cq group by tag, yr), yearly as (select tag, yr, questions, total_answers, total_answers::double / questions as answers_per_question, acc::double / questions as approved_rate from cc)
select tag, min(yr) as first_yr, max(yr) as last_yr, count(*)::bigint as years_present, min(questions) as min_questions, max(questions) as max_questions from yearly group by tag
