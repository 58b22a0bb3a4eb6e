-- Units per transaction by city; units summed per store-day before the join.
WITH train AS (SELECT id, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date, store_nbr, item_nbr, unit_sales, onpromotion FROM store_item_sales),
tx AS (SELECT store_nbr, transactions, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date FROM store_transactions),
days AS (SELECT store_nbr, date, sum(unit_sales::DECIMAL(38,6)) AS day_units FROM train WHERE date IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT st.city, sum(d.day_units) AS total_items_sold, sum(tx.transactions)::BIGINT AS total_transactions
  FROM days d JOIN tx ON d.store_nbr = tx.store_nbr AND d.date = tx.date
  JOIN store_list st ON d.store_nbr = st.store_nbr
  GROUP BY 1)
SELECT city, total_items_sold::DOUBLE AS total_items_sold, total_transactions,
       round(total_items_sold::DOUBLE / nullif(total_transactions, 0), 2) AS avg_basket_size,
       dense_rank() OVER (ORDER BY total_items_sold::DOUBLE / nullif(total_transactions, 0) DESC NULLS LAST)::BIGINT AS city_rank
FROM c
ORDER BY city_rank, city
