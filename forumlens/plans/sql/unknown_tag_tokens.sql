with t as (select distinct id, creation_date, unnest(string_split(tags, '|')) as token from questions where tags is not null)
select token, count(distinct id)::bigint as questions, min(creation_date) as first_seen from t where token not in (select tag_name from tag_catalog) group by token
