select distinct id, reason from (select id, 'null_creation_date' as reason from questions where creation_date is null union all select id, 'negative_answer_count' from questions where answer_count < 0 union all select id, 'negative_comment_count' from questions where comment_count < 0 union all select id, 'negative_view_count' from questions where view_count < 0)
