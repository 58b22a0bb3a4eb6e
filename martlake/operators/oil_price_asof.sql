-- Units of every sales day beside the oil price last known on that day.
WITH train AS (SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date, store_nbr, item_nbr, unit_sales, lower(onpromotion) AS promo FROM store_item_sales),
price AS (SELECT date, avg(dcoilwtico) AS price FROM (SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date, dcoilwtico FROM oil_prices) WHERE date IS NOT NULL AND dcoilwtico IS NOT NULL GROUP BY date),
days AS (SELECT date, sum(unit_sales::DECIMAL(38,6))::DOUBLE AS total_units FROM train WHERE date IS NOT NULL GROUP BY date)
SELECT d.date, d.total_units, p.date AS price_date, p.price AS oil_price, d.date - p.date AS age_days
FROM days d ASOF LEFT JOIN price p ON d.date >= p.date
