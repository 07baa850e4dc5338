-- The refreshed 'seller_master' lookup table.
SELECT "seller_np_name", "seller_np", "updated_date", "snp_mask", "tsp_powered", "spoc_email" FROM {lookup_seller_master}
