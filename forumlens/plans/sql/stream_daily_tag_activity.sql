with q as (select distinct id, creation_date, tags, answer_count, accepted_answer_id from questions where creation_date is not null and tags is not null),
t as (select distinct id, cast(creation_date as date) as day, unnest(string_split(tags, '|')) as tag, answer_count, accepted_answer_id from q)
select day, tag, count(distinct id)::bigint as questions, count(distinct id) filter (where answer_count > 0)::bigint as answered, count(distinct id) filter (where accepted_answer_id is not null)::bigint as accepted from t group by day, tag
