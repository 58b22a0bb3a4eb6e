-- Store transactions with the date parsed and moved last.
SELECT store_nbr, transactions, CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS date FROM store_transactions
