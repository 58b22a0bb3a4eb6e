-- Defect counts of the raw sales table.
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END) IS NULL)::BIGINT AS bad_dates,
       count(*) FILTER (WHERE unit_sales IS NULL)::BIGINT AS null_units,
       count(*) FILTER (WHERE unit_sales < 0)::BIGINT AS negative_units,
       count(*) FILTER (WHERE item_nbr NOT IN (SELECT item_nbr FROM item_catalog) OR item_nbr IS NULL)::BIGINT AS unknown_items,
       count(*) FILTER (WHERE store_nbr NOT IN (SELECT store_nbr FROM store_list) OR store_nbr IS NULL)::BIGINT AS unknown_stores,
       (count(*) - count(DISTINCT id))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE onpromotion IS NULL)::BIGINT AS unrecorded_promotion
FROM store_item_sales
