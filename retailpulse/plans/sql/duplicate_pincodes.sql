-- Pincodes held by two or more lookup rows, with their row and district counts.
SELECT pincode, count(*) AS n_rows, count(DISTINCT districtname) AS n_districts
FROM {lookup_pincode} l WHERE pincode IS NOT NULL GROUP BY pincode HAVING count(*) >= 2
