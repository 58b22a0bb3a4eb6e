-- The items table as the lake stores it.
SELECT item_nbr, family, class, perishable FROM item_catalog
