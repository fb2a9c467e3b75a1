with d as (select question_id, observed_at, ingested_at, count(*) as copies from question_updates group by all)
select cast(ingested_at as date) as day, sum(copies)::bigint as rows, count(*)::bigint as distinct_rows, (sum(copies) - count(*))::bigint as redelivered, count(*) filter (where observed_at is not null and epoch_us(ingested_at) - epoch_us(observed_at) > 86400000000)::bigint as late_rows, count(*) filter (where observed_at is null)::bigint as null_observed, max(floor((epoch_us(ingested_at) - epoch_us(observed_at)) / 1000000.0))::bigint as max_lateness_seconds from d group by 1
