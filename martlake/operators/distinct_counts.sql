-- Distinct cities, states and families.
SELECT (SELECT count(DISTINCT city) FROM store_list)::BIGINT AS n_cities,
       (SELECT count(DISTINCT state) FROM store_list)::BIGINT AS n_states,
       (SELECT count(DISTINCT family) FROM item_catalog)::BIGINT AS n_families
