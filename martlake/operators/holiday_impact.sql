-- Best local-holiday city-day against best national-holiday city-day, per city.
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
