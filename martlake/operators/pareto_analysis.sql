-- Pareto split of items by units sold (RANGE frame: tied items share one running value).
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
