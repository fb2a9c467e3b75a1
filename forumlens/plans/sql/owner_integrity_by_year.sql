with q as (select distinct id, creation_date, owner_user_id from questions),
j as (select q.*, cast(year(q.creation_date) as bigint) as yr, u.id is not null as found, u.creation_date as oc from q left join users u on q.owner_user_id = u.id),
t as (select yr, count(*)::bigint as questions, count(*) filter (where owner_user_id is null)::bigint as null_owner, count(*) filter (where owner_user_id is not null and not found)::bigint as missing_owner, count(*) filter (where found and oc is not null and oc > creation_date)::bigint as owner_after_question from j group by yr),
po as (select yr, owner_user_id, count(*) as owned from j where owner_user_id is not null group by all),
top as (select yr, owned from (select *, row_number() over (partition by yr order by owned desc, owner_user_id) as rk from po) where rk = 1)
select t.*, top.owned::double / t.questions as hot_owner_share from t left join top on t.yr is not distinct from top.yr
