"""Sources and sinks: feed scans, spreadsheet grids and versioned Parquet tables."""
