-- Correlation of monthly units and oil price.
WITH q8 AS (
WITH t AS (SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS d, unit_sales FROM store_item_sales),
o AS (SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS d, dcoilwtico FROM oil_prices),
s AS (SELECT date_trunc('month', d)::DATE AS month, sum(unit_sales::DECIMAL(38,6))::DOUBLE AS total_sales FROM t WHERE d IS NOT NULL GROUP BY 1),
p AS (SELECT date_trunc('month', d)::DATE AS month, avg(dcoilwtico) AS avg_oil_price FROM o WHERE d IS NOT NULL GROUP BY 1)
SELECT s.month, total_sales, avg_oil_price FROM s JOIN p ON s.month = p.month
ORDER BY s.month
),
p AS (SELECT * FROM q8 WHERE total_sales IS NOT NULL AND avg_oil_price IS NOT NULL),
r AS (SELECT count(*)::BIGINT AS pairs,
             regr_sxy(total_sales, avg_oil_price) / nullif(sqrt(regr_sxx(total_sales, avg_oil_price)
                                                                * regr_syy(total_sales, avg_oil_price)), 0) AS correlation
      FROM p)
SELECT pairs, correlation,
       CASE WHEN correlation > 0.5 THEN 'strong positive' WHEN correlation < -0.5 THEN 'strong negative' ELSE 'weak' END
         AS strength
FROM r
