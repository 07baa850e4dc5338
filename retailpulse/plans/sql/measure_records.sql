-- Measure records of the formula sheets: stitched formula and the dictionary tables it mentions.
WITH m AS (
  SELECT *, (table_name IS NOT NULL AND table_name <> '' AND measure_name IS NOT NULL AND measure_name <> '') AS is_start
  FROM measure_sheet
),
r AS (
  SELECT *, max(CASE WHEN is_start THEN row_no END) OVER (
    PARTITION BY sheet_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_start
  FROM m
),
rec AS (
  SELECT sheet_id, record_start AS row_no,
    max(CASE WHEN row_no = record_start THEN table_name END) AS table_name,
    max(CASE WHEN row_no = record_start THEN measure_name END) AS measure_name,
    coalesce(string_agg(measures, chr(10) ORDER BY row_no) FILTER (WHERE measures IS NOT NULL AND measures <> ''), '') AS measures
  FROM r WHERE record_start IS NOT NULL GROUP BY sheet_id, record_start
)
SELECT *, list_filter([
    CASE WHEN regexp_matches(measures, '(?i)\bOrdernhm\b') THEN 'Ordernhm' END,
    CASE WHEN regexp_matches(measures, '(?i)\bCancellation code\b') THEN 'Cancellation code' END,
    CASE WHEN regexp_matches(measures, '(?i)\bdimdate\b') THEN 'dimdate' END,
    CASE WHEN regexp_matches(measures, '(?i)\bSocial\b') THEN 'Social' END,
    CASE WHEN regexp_matches(measures, '(?i)\bcred\b') THEN 'cred' END,
    CASE WHEN regexp_matches(measures, '(?i)\bItemnhm\b') THEN 'Itemnhm' END,
    CASE WHEN regexp_matches(measures, '(?i)\bSeller NP\b') THEN 'Seller NP' END], lambda x: x IS NOT NULL) AS source_list
FROM rec
