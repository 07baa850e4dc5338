"""Order and logistics reporting jobs for a retail network, written as Spark DataFrame plans.

The package turns raw order and shipment feeds into cleansed, upserted tables, derives the
order status fact and its reports, loads lookup tables from exported spreadsheets and builds
a catalogue of report formulas.  Every job is a lazy DataFrame plan; I/O happens only at the
edges (``retailpulse.sources``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
