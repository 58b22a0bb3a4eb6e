-- Units and rows per store and parsed day.
WITH train AS (SELECT id, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date, store_nbr, item_nbr, unit_sales, onpromotion FROM store_item_sales)
SELECT store_nbr, date, sum(unit_sales::DECIMAL(38,6))::DOUBLE AS total_units, count(*) AS row_count
FROM train WHERE date IS NOT NULL
GROUP BY store_nbr, date
