"""End-to-end jobs: order and logistics loads, the status fact, lookups, catalogue and reports."""
