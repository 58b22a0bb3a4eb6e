-- Year by month cross-table of units.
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
