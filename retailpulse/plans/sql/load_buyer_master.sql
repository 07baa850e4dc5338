-- The refreshed 'buyer_master' lookup table.
SELECT "buyer_np_name", "buyer_np", "updated_date", "bnp_mask", "domain", "tsp_powered", "spoc_email" FROM {lookup_buyer_master}
