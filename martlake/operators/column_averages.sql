-- Mean units, transactions and oil price.
WITH train AS (SELECT id, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date, store_nbr, item_nbr, unit_sales, onpromotion FROM store_item_sales),
items AS (SELECT * FROM item_catalog),
stores AS (SELECT * FROM store_list),
oil AS (SELECT dcoilwtico, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date FROM oil_prices),
transactions AS (SELECT store_nbr, transactions, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date FROM store_transactions),
holidays_events AS (SELECT type, locale, locale_name, description,
  CASE WHEN lower(transferred) = 'true' THEN true WHEN lower(transferred) = 'false' THEN false END AS transferred,
  CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date FROM holiday_events)
SELECT (SELECT avg(unit_sales) FROM train) AS avg_unit_sales,
       (SELECT avg(transactions) FROM transactions) AS avg_transactions,
       (SELECT avg(dcoilwtico) FROM oil) AS avg_oil_price
