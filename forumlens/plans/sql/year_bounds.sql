select cast(max(year(creation_date)) as bigint) as max_year, cast(max(year(creation_date)) - 9 as bigint) as min_year from questions
