-- Non-null map ids against distinct map ids.
SELECT count(id)::BIGINT AS total_ids, count(DISTINCT id)::BIGINT AS total_distinct_ids FROM interest_map
