-- Daily units per store and family beside what may explain them.
WITH train AS (SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date, store_nbr, item_nbr, unit_sales, lower(onpromotion) AS promo FROM store_item_sales),
hol AS (SELECT locale, locale_name, description, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date FROM holiday_events WHERE type = 'Holiday' AND lower(transferred) = 'false'),
price AS (SELECT date, avg(dcoilwtico) AS price FROM (SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date, dcoilwtico FROM oil_prices) WHERE date IS NOT NULL AND dcoilwtico IS NOT NULL GROUP BY date),
known AS (SELECT t.*, family, city FROM train t JOIN item_catalog USING (item_nbr) JOIN store_list USING (store_nbr) WHERE date IS NOT NULL),
days AS (SELECT store_nbr, city, date, count(*) FILTER (promo IN ('true', 'false')) AS told FROM known GROUP BY ALL),
grid AS (SELECT * FROM days JOIN (SELECT DISTINCT store_nbr, family FROM known) USING (store_nbr)),
sold AS (SELECT store_nbr, date, family, sum(unit_sales::DECIMAL(38,6))::DOUBLE AS units, count(*) FILTER (promo = 'true') AS promoted FROM known GROUP BY ALL),
tickets AS (SELECT store_nbr, date, avg(transactions) AS transactions FROM (SELECT store_nbr, transactions, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date FROM store_transactions) GROUP BY ALL)
SELECT g.store_nbr, g.date, g.family, coalesce(units, 0) AS units, CASE WHEN told > 0 THEN coalesce(promoted, 0) END AS promoted_rows, transactions,
       p.price AS oil_price, (g.date IN (SELECT date FROM hol WHERE locale = 'National' AND date IS NOT NULL)
       OR (g.date, g.city) IN (SELECT (date, locale_name) FROM hol WHERE locale = 'Local' AND date IS NOT NULL)) AS holiday
FROM grid g LEFT JOIN sold USING (store_nbr, date, family) LEFT JOIN tickets USING (store_nbr, date) ASOF LEFT JOIN price p ON g.date >= p.date
