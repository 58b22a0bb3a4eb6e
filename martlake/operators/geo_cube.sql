-- Units over the full cube of state and city.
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
