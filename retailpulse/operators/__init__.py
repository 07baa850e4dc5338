"""DataFrame operators: first-row-per-group, merges, record stitching and text tagging."""
