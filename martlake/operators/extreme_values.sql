-- Largest sale and oil price range.
SELECT (SELECT max(unit_sales) FROM store_item_sales) AS max_unit_sales,
       (SELECT min(dcoilwtico) FROM oil_prices) AS min_oil_price,
       (SELECT max(dcoilwtico) FROM oil_prices) AS max_oil_price
