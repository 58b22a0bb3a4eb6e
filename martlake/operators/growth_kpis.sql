-- Mean growth and the fastest-growing row.
WITH q2 AS (
WITH train AS (SELECT id, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date, store_nbr, item_nbr, unit_sales, onpromotion FROM store_item_sales),
per AS (
  SELECT t.store_nbr, st.city, year(t.date)::BIGINT AS sales_year, sum(t.unit_sales::DECIMAL(38,6)) AS s
  FROM train t JOIN item_catalog i ON t.item_nbr = i.item_nbr JOIN store_list st ON t.store_nbr = st.store_nbr
  WHERE i.perishable = 1 AND t.date IS NOT NULL
  GROUP BY 1, 2, 3),
lagged AS (SELECT *, lag(s) OVER (PARTITION BY store_nbr ORDER BY sales_year) AS prev FROM per)
SELECT city, sales_year, round(s::DOUBLE, 0) AS current_sales, round(prev::DOUBLE, 0) AS previous_sales,
       round(100 * (s - prev)::DOUBLE / nullif(prev::DOUBLE, 0), 2) AS growth_pct
FROM lagged
WHERE sales_year = 2016 AND prev IS NOT NULL
ORDER BY s DESC NULLS LAST, store_nbr
LIMIT 20
),
g AS (SELECT * FROM q2 WHERE growth_pct IS NOT NULL),
b AS (SELECT city, growth_pct FROM g ORDER BY growth_pct DESC, current_sales DESC NULLS LAST, city LIMIT 1)
SELECT (SELECT avg(growth_pct) FROM g) AS avg_growth, (SELECT city FROM b) AS best_city,
       (SELECT growth_pct FROM b) AS best_growth
