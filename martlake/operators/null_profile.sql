-- NULL count and share of every column of every lake table.
WITH train AS (SELECT id, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date, store_nbr, item_nbr, unit_sales, onpromotion FROM store_item_sales),
items AS (SELECT * FROM item_catalog),
stores AS (SELECT * FROM store_list),
oil AS (SELECT dcoilwtico, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date FROM oil_prices),
transactions AS (SELECT store_nbr, transactions, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date FROM store_transactions),
holidays_events AS (SELECT type, locale, locale_name, description,
  CASE WHEN lower(transferred) = 'true' THEN true WHEN lower(transferred) = 'false' THEN false END AS transferred,
  CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date FROM holiday_events),
n AS (
  SELECT 'train' AS table_name, 'id' AS column_name, count(*) - count(id) AS null_count, count(*) AS n FROM train
  UNION ALL SELECT 'train' AS table_name, 'date' AS column_name, count(*) - count(date) AS null_count, count(*) AS n FROM train
  UNION ALL SELECT 'train' AS table_name, 'store_nbr' AS column_name, count(*) - count(store_nbr) AS null_count, count(*) AS n FROM train
  UNION ALL SELECT 'train' AS table_name, 'item_nbr' AS column_name, count(*) - count(item_nbr) AS null_count, count(*) AS n FROM train
  UNION ALL SELECT 'train' AS table_name, 'unit_sales' AS column_name, count(*) - count(unit_sales) AS null_count, count(*) AS n FROM train
  UNION ALL SELECT 'train' AS table_name, 'onpromotion' AS column_name, count(*) - count(onpromotion) AS null_count, count(*) AS n FROM train
  UNION ALL SELECT 'items' AS table_name, 'item_nbr' AS column_name, count(*) - count(item_nbr) AS null_count, count(*) AS n FROM items
  UNION ALL SELECT 'items' AS table_name, 'family' AS column_name, count(*) - count(family) AS null_count, count(*) AS n FROM items
  UNION ALL SELECT 'items' AS table_name, 'class' AS column_name, count(*) - count(class) AS null_count, count(*) AS n FROM items
  UNION ALL SELECT 'items' AS table_name, 'perishable' AS column_name, count(*) - count(perishable) AS null_count, count(*) AS n FROM items
  UNION ALL SELECT 'stores' AS table_name, 'store_nbr' AS column_name, count(*) - count(store_nbr) AS null_count, count(*) AS n FROM stores
  UNION ALL SELECT 'stores' AS table_name, 'city' AS column_name, count(*) - count(city) AS null_count, count(*) AS n FROM stores
  UNION ALL SELECT 'stores' AS table_name, 'state' AS column_name, count(*) - count(state) AS null_count, count(*) AS n FROM stores
  UNION ALL SELECT 'stores' AS table_name, 'type' AS column_name, count(*) - count(type) AS null_count, count(*) AS n FROM stores
  UNION ALL SELECT 'stores' AS table_name, 'cluster' AS column_name, count(*) - count(cluster) AS null_count, count(*) AS n FROM stores
  UNION ALL SELECT 'oil' AS table_name, 'dcoilwtico' AS column_name, count(*) - count(dcoilwtico) AS null_count, count(*) AS n FROM oil
  UNION ALL SELECT 'oil' AS table_name, 'date' AS column_name, count(*) - count(date) AS null_count, count(*) AS n FROM oil
  UNION ALL SELECT 'transactions' AS table_name, 'store_nbr' AS column_name, count(*) - count(store_nbr) AS null_count, count(*) AS n FROM transactions
  UNION ALL SELECT 'transactions' AS table_name, 'transactions' AS column_name, count(*) - count(transactions) AS null_count, count(*) AS n FROM transactions
  UNION ALL SELECT 'transactions' AS table_name, 'date' AS column_name, count(*) - count(date) AS null_count, count(*) AS n FROM transactions
  UNION ALL SELECT 'holidays_events' AS table_name, 'type' AS column_name, count(*) - count(type) AS null_count, count(*) AS n FROM holidays_events
  UNION ALL SELECT 'holidays_events' AS table_name, 'locale' AS column_name, count(*) - count(locale) AS null_count, count(*) AS n FROM holidays_events
  UNION ALL SELECT 'holidays_events' AS table_name, 'locale_name' AS column_name, count(*) - count(locale_name) AS null_count, count(*) AS n FROM holidays_events
  UNION ALL SELECT 'holidays_events' AS table_name, 'description' AS column_name, count(*) - count(description) AS null_count, count(*) AS n FROM holidays_events
  UNION ALL SELECT 'holidays_events' AS table_name, 'transferred' AS column_name, count(*) - count(transferred) AS null_count, count(*) AS n FROM holidays_events
  UNION ALL SELECT 'holidays_events' AS table_name, 'date' AS column_name, count(*) - count(date) AS null_count, count(*) AS n FROM holidays_events)
SELECT table_name, column_name, null_count::BIGINT AS null_count,
       coalesce(round(100.0 * null_count / nullif(n, 0), 2), 0.0) AS null_pct
FROM n
