-- The refreshed 'buyer_access' lookup table.
SELECT "bapid", "email_address", "tsp", "update_date" FROM {lookup_buyer_access}
