-- Stretches of a store's open days in which an item was missing for more than five times its mean distance.
WITH train AS (SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date, store_nbr, item_nbr, unit_sales, lower(onpromotion) AS promo FROM store_item_sales),
open_days AS (SELECT store_nbr, date, row_number() OVER (PARTITION BY store_nbr ORDER BY date) AS day
              FROM (SELECT DISTINCT store_nbr, date FROM train WHERE date IS NOT NULL)),
sold AS (SELECT DISTINCT store_nbr, item_nbr, date, day FROM train JOIN open_days USING (store_nbr, date) WHERE unit_sales > 0),
steps AS (SELECT *, lag(date) OVER w AS last_sold, day - lag(day) OVER w AS distance FROM sold WINDOW w AS (PARTITION BY store_nbr, item_nbr ORDER BY date)),
means AS (SELECT store_nbr, item_nbr, sum(distance) AS total, count(distance) AS n FROM steps GROUP BY ALL)
SELECT store_nbr, item_nbr, last_sold, date AS sold_again, distance - 1 AS missed_days, total / n AS mean_distance
FROM steps JOIN means USING (store_nbr, item_nbr) WHERE distance * n > 5 * total
