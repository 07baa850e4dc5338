-- The refreshed 'seller_access' lookup table.
SELECT "bppid", "email_address", "tsp", "update_date", "tsp_secondary" FROM {lookup_seller_access}
