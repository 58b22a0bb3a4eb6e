-- Units per family over the top-families mart.
WITH q3 AS (
WITH t AS (
  SELECT st.city, i.family, sum(s.unit_sales::DECIMAL(38,6)) AS total
  FROM store_item_sales s JOIN item_catalog i ON s.item_nbr = i.item_nbr JOIN store_list st ON s.store_nbr = st.store_nbr
  GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY city ORDER BY total DESC NULLS LAST) AS rank_in_city FROM t)
SELECT city, family, round(total::DOUBLE, 2) AS total_sold, rank_in_city::BIGINT AS rank_in_city
FROM r WHERE rank_in_city <= 3
ORDER BY city, rank_in_city, family
)
SELECT family, sum(total_sold) AS weight FROM q3 GROUP BY family
