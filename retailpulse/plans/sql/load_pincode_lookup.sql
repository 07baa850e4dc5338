-- The refreshed 'pincode' lookup table.
SELECT "pincode", "districtname", "statename", "tier", "zones" FROM {lookup_pincode}
