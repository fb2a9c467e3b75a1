with q as (select distinct id, owner_user_id, creation_date, accepted_answer_id from questions where owner_user_id is not null),
o as (select owner_user_id, count(*) as questions, count(accepted_answer_id) as accepted, coalesce(max(year(creation_date)) > min(year(creation_date)), false) as returned from q group by owner_user_id)
select year(u.creation_date)::bigint as account_year, count(*)::bigint as askers, (count(*) filter (where o.returned))::bigint as returning_askers, (count(*) filter (where o.returned))::double / count(*) as retention_rate, sum(o.questions)::bigint as questions, sum(o.accepted)::double / sum(o.questions) as accepted_rate
from o left join users u on o.owner_user_id = u.id
group by year(u.creation_date)
