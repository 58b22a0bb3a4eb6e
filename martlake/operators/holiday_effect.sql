-- Per holiday the median of a store-day's units against like weekdays of the four weeks around it.
WITH train AS (SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date, store_nbr, item_nbr, unit_sales, lower(onpromotion) AS promo FROM store_item_sales),
hol AS (SELECT locale, locale_name, description, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date FROM holiday_events WHERE type = 'Holiday' AND lower(transferred) = 'false'),
days AS (SELECT store_nbr, city, date, sum(unit_sales::DECIMAL(38,6))::DOUBLE AS units FROM train JOIN store_list USING (store_nbr)
         WHERE date IS NOT NULL GROUP BY ALL HAVING sum(unit_sales) IS NOT NULL),
found AS (SELECT DISTINCT d.store_nbr, d.date, d.units, h.description FROM days d JOIN hol h ON h.date = d.date
          AND (h.locale = 'National' OR h.locale = 'Local' AND h.locale_name = d.city)),
ordinary AS (SELECT * FROM days d WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.store_nbr = d.store_nbr AND f.date = d.date)),
usual AS (SELECT f.description, f.store_nbr, f.date, f.units, median(o.units) AS usual FROM found f JOIN ordinary o ON o.store_nbr = f.store_nbr
          AND abs(o.date - f.date) IN (7, 14, 21, 28) GROUP BY ALL)
SELECT description, count(*) AS store_days, median(units / usual) AS effect_ratio FROM usual WHERE usual > 0 GROUP BY description
