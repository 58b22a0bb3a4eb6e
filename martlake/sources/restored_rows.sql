-- Rows per lake table before and after the sales fact, replaced by its deliveries, is restored.
SELECT 'train' AS table_name, (SELECT count(*) FROM sales_deliveries) AS rows_before, (SELECT count(*) FROM store_item_sales) AS row_count
UNION ALL SELECT 'items', count(*), count(*) FROM item_catalog
UNION ALL SELECT 'stores', count(*), count(*) FROM store_list
UNION ALL SELECT 'oil', count(*), count(*) FROM oil_prices
UNION ALL SELECT 'transactions', count(*), count(*) FROM store_transactions
UNION ALL SELECT 'holidays_events', count(*), count(*) FROM holiday_events
