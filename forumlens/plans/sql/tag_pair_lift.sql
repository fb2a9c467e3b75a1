with bounds as (select max(year(creation_date)) as max_year from questions),
tq as (select distinct id, tags from questions where year(creation_date) = (select max_year from bounds) and tags is not null),
tok as (select distinct id, unnest(string_split(tags, '|')) as tag from tq),
pop as (select count(*) as n from tq),
per_tag as (select tag, count(*) as c from tok group by tag),
pairs as (select a.tag as t1, b.tag as t2, count(*) as questions from tok a join tok b on a.id = b.id and a.tag < b.tag group by all having count(*) >= 50)
select p.t1 || ' + ' || p.t2 as label, p.questions::bigint as questions, l.c::bigint as t1_questions, r.c::bigint as t2_questions, pop.n::bigint as tagged_questions,
  (p.questions * pop.n)::double / (l.c::double * r.c::double) as lift
from pairs p join per_tag l on l.tag = p.t1 join per_tag r on r.tag = p.t2 cross join pop
order by lift desc, label
