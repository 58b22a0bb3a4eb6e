-- Marts, samples and rows of a full gold build.
WITH inv AS (
SELECT 'q1_pareto_analysis' AS table_name, count(*)::BIGINT AS row_count, 5::BIGINT AS col_count FROM (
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
) m0
UNION ALL
SELECT 'q2_perishable_growth' AS table_name, count(*)::BIGINT AS row_count, 5::BIGINT AS col_count FROM (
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
) m1
UNION ALL
SELECT 'q3_top_products_city' AS table_name, count(*)::BIGINT AS row_count, 4::BIGINT AS col_count FROM (
WITH t AS (
  SELECT st.city, i.family, sum(s.unit_sales::DECIMAL(38,6)) AS total
  FROM store_item_sales s JOIN item_catalog i ON s.item_nbr = i.item_nbr JOIN store_list st ON s.store_nbr = st.store_nbr
  GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY city ORDER BY total DESC NULLS LAST) AS rank_in_city FROM t)
SELECT city, family, round(total::DOUBLE, 2) AS total_sold, rank_in_city::BIGINT AS rank_in_city
FROM r WHERE rank_in_city <= 3
ORDER BY city, rank_in_city, family
) m2
UNION ALL
SELECT 'q4_basket_size_analysis' AS table_name, count(*)::BIGINT AS row_count, 5::BIGINT AS col_count FROM (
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
) m3
UNION ALL
SELECT 'q5_holiday_impact' AS table_name, count(*)::BIGINT AS row_count, 5::BIGINT AS col_count FROM (
WITH train AS (SELECT id, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date, store_nbr, item_nbr, unit_sales, onpromotion FROM store_item_sales),
hol AS (SELECT locale, locale_name, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date FROM holiday_events
        WHERE type = 'Holiday' AND lower(transferred) = 'false'),
nat AS (SELECT DISTINCT date FROM hol WHERE locale = 'National'),
loc AS (SELECT DISTINCT locale_name AS city, date FROM hol WHERE locale = 'Local'),
cd AS (SELECT st.city, t.date, sum(t.unit_sales::DECIMAL(38,6)) AS units
       FROM train t JOIN store_list st ON t.store_nbr = st.store_nbr
       WHERE t.date IS NOT NULL GROUP BY 1, 2),
per AS (
  SELECT cd.city, max(CASE WHEN nat.date IS NOT NULL THEN cd.units END) AS nat_v,
         max(CASE WHEN loc.date IS NOT NULL THEN cd.units END) AS loc_v
  FROM cd LEFT JOIN nat ON cd.date = nat.date LEFT JOIN loc ON cd.city = loc.city AND cd.date = loc.date
  GROUP BY cd.city)
SELECT city, round(nat_v::DOUBLE, 2) AS national_holiday_avg, round(loc_v::DOUBLE, 2) AS local_holiday_avg,
       CASE WHEN loc_v > nat_v THEN 'Local' ELSE 'National' END AS winner_type,
       rank() OVER (ORDER BY loc_v DESC)::BIGINT AS local_holiday_rank
FROM per WHERE loc_v IS NOT NULL
ORDER BY local_holiday_rank, city
) m4
UNION ALL
SELECT 'q6_geo_cube' AS table_name, count(*)::BIGINT AS row_count, 4::BIGINT AS col_count FROM (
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
) m5
UNION ALL
SELECT 'q7_sales_monthly_pivot' AS table_name, count(*)::BIGINT AS row_count, 13::BIGINT AS col_count FROM (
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
) m6
UNION ALL
SELECT 'q8_oil_sales' AS table_name, count(*)::BIGINT AS row_count, 3::BIGINT AS col_count FROM (
WITH t AS (SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS d, unit_sales FROM store_item_sales),
o AS (SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS d, dcoilwtico FROM oil_prices),
s AS (SELECT date_trunc('month', d)::DATE AS month, sum(unit_sales::DECIMAL(38,6))::DOUBLE AS total_sales FROM t WHERE d IS NOT NULL GROUP BY 1),
p AS (SELECT date_trunc('month', d)::DATE AS month, avg(dcoilwtico) AS avg_oil_price FROM o WHERE d IS NOT NULL GROUP BY 1)
SELECT s.month, total_sales, avg_oil_price FROM s JOIN p ON s.month = p.month
ORDER BY s.month
) m7
UNION ALL
SELECT 'sample_train', least(300, count(*))::BIGINT, 6::BIGINT FROM store_item_sales
UNION ALL
SELECT 'sample_items', least(300, count(*))::BIGINT, 4::BIGINT FROM item_catalog
UNION ALL
SELECT 'sample_stores', least(300, count(*))::BIGINT, 5::BIGINT FROM store_list
UNION ALL
SELECT 'sample_transactions', least(300, count(*))::BIGINT, 3::BIGINT FROM store_transactions
UNION ALL
SELECT 'sample_oil', least(300, count(*))::BIGINT, 2::BIGINT FROM oil_prices
UNION ALL
SELECT 'sample_holidays_events', least(300, count(*))::BIGINT, 6::BIGINT FROM holiday_events
)
SELECT count(*) FILTER (WHERE starts_with(table_name, 'q'))::BIGINT AS mart_tables,
       count(*) FILTER (WHERE starts_with(table_name, 'sample_'))::BIGINT AS sample_tables,
       coalesce(sum(row_count), 0)::BIGINT AS total_rows
FROM inv
