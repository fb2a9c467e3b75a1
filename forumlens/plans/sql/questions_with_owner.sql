select q.id, q.owner_user_id, u.id is not null as owner_found, u.reputation as owner_reputation, u.creation_date as owner_creation_date from (select distinct id, owner_user_id from questions) q left join users u on q.owner_user_id = u.id
