-- Sorted choices of each report filter.
WITH q1 AS (
WITH totals AS (
  SELECT s.item_nbr, i.family, sum(s.unit_sales::DECIMAL(38,6)) AS total_sales
  FROM store_item_sales s JOIN item_catalog i ON s.item_nbr = i.item_nbr
  GROUP BY s.item_nbr, i.family),
ranked AS (
  SELECT *, sum(total_sales) OVER (ORDER BY total_sales DESC NULLS LAST
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         sum(total_sales) OVER () AS grand
  FROM totals)
SELECT item_nbr, family, total_sales::DOUBLE AS total_sales,
       round(100 * coalesce(running, grand)::DOUBLE / nullif(grand::DOUBLE, 0), 2) AS cumulative_pct,
       CASE WHEN coalesce(running, grand)::DOUBLE / nullif(grand::DOUBLE, 0) <= 0.80 THEN 'Top 80% (Core Revenue)'
            ELSE 'Bottom 20% (Dead Stock / Long Tail)' END AS pareto_group
FROM ranked
ORDER BY total_sales DESC NULLS LAST, item_nbr
), q2 AS (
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
), q3 AS (
WITH t AS (
  SELECT st.city, i.family, sum(s.unit_sales::DECIMAL(38,6)) AS total
  FROM store_item_sales s JOIN item_catalog i ON s.item_nbr = i.item_nbr JOIN store_list st ON s.store_nbr = st.store_nbr
  GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY city ORDER BY total DESC NULLS LAST) AS rank_in_city FROM t)
SELECT city, family, round(total::DOUBLE, 2) AS total_sold, rank_in_city::BIGINT AS rank_in_city
FROM r WHERE rank_in_city <= 3
ORDER BY city, rank_in_city, family
), q6 AS (
WITH j AS (SELECT st.state, st.city, s.unit_sales
           FROM store_item_sales s JOIN store_list st ON s.store_nbr = st.store_nbr),
c AS (SELECT state, city, sum(unit_sales::DECIMAL(38,6)) AS t, grouping(state) AS gs, grouping(city) AS gc
      FROM j GROUP BY CUBE (state, city))
SELECT CASE WHEN gs = 1 THEN 'Grand Total' ELSE state END AS state,
       CASE WHEN gc = 1 THEN 'All Cities' ELSE city END AS city,
       round(t::DOUBLE, 2) AS total_sales,
       CASE WHEN gs = 1 AND gc = 1 THEN 'National Level' WHEN gc = 1 THEN 'State Level' ELSE 'City Level' END
         AS aggregation_level
FROM c
ORDER BY total_sales DESC NULLS LAST, state, city
), q7 AS (
WITH t0 AS (SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS d, unit_sales FROM store_item_sales),
t AS (SELECT year(d)::BIGINT AS year, month(d) AS month, unit_sales FROM t0)
SELECT year,
       round((sum(unit_sales::DECIMAL(38,6)) FILTER (WHERE month = 1))::DOUBLE, 2) AS "1",
       round((sum(unit_sales::DECIMAL(38,6)) FILTER (WHERE month = 2))::DOUBLE, 2) AS "2",
       round((sum(unit_sales::DECIMAL(38,6)) FILTER (WHERE month = 3))::DOUBLE, 2) AS "3",
       round((sum(unit_sales::DECIMAL(38,6)) FILTER (WHERE month = 4))::DOUBLE, 2) AS "4",
       round((sum(unit_sales::DECIMAL(38,6)) FILTER (WHERE month = 5))::DOUBLE, 2) AS "5",
       round((sum(unit_sales::DECIMAL(38,6)) FILTER (WHERE month = 6))::DOUBLE, 2) AS "6",
       round((sum(unit_sales::DECIMAL(38,6)) FILTER (WHERE month = 7))::DOUBLE, 2) AS "7",
       round((sum(unit_sales::DECIMAL(38,6)) FILTER (WHERE month = 8))::DOUBLE, 2) AS "8",
       round((sum(unit_sales::DECIMAL(38,6)) FILTER (WHERE month = 9))::DOUBLE, 2) AS "9",
       round((sum(unit_sales::DECIMAL(38,6)) FILTER (WHERE month = 10))::DOUBLE, 2) AS "10",
       round((sum(unit_sales::DECIMAL(38,6)) FILTER (WHERE month = 11))::DOUBLE, 2) AS "11",
       round((sum(unit_sales::DECIMAL(38,6)) FILTER (WHERE month = 12))::DOUBLE, 2) AS "12"
FROM t GROUP BY year
ORDER BY year NULLS LAST
),
o AS (
  SELECT DISTINCT 'family' AS filter, family AS value, NULL::BIGINT AS num FROM q1 WHERE family IS NOT NULL
  UNION ALL SELECT DISTINCT 'growth_city', city, NULL FROM q2 WHERE city IS NOT NULL
  UNION ALL SELECT DISTINCT 'top_city', city, NULL FROM q3 WHERE city IS NOT NULL
  UNION ALL SELECT DISTINCT 'state', state, NULL FROM q6 WHERE aggregation_level = 'State Level' AND state IS NOT NULL
  UNION ALL SELECT DISTINCT 'year', CAST(year AS VARCHAR), year FROM q7 WHERE year IS NOT NULL)
SELECT filter, value, row_number() OVER (PARTITION BY filter ORDER BY num, value COLLATE C)::BIGINT AS position
FROM o ORDER BY filter, position
