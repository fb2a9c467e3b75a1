with bounds as (select max(year(creation_date)) as max_year from questions), tq as (select distinct id, tags, answer_count, accepted_answer_id from questions where year(creation_date) = (select max_year from bounds) and tags is not null),
occ as (select id, answer_count, accepted_answer_id, unnest(string_split(tags, '|')) as token from tq),
al as (select tag_name, synonym_of from tag_catalog where synonym_of is not null),
m as (select distinct id, answer_count, accepted_answer_id, coalesce(al.synonym_of, occ.token) as label from occ left join al on occ.token = al.tag_name),
c as (select label, count(*)::bigint as questions, sum(answer_count)::bigint as total_answers, count(accepted_answer_id)::bigint as acc from m group by label having count(*) >= 200)
select label, label in (select tag_name from tag_catalog) as in_catalog, questions, total_answers, total_answers::double / questions as avg_answers_per_q, acc::double / questions as approved_rate from c
