"""Lookup tables loaded from exported spreadsheets, fully refreshed.

Each lookup is a fixed all-string table.  A refresh writes a new version only when the sheet
can be read and has data rows, so an empty or broken export never wipes the stored lookup.
When reports join a lookup and several of its rows share the join value, the row nearest the
top of the sheet (smallest ``row_no``) is used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.operators.dedupe import keep_first
from retailpulse.schemas import all_string_schema
from retailpulse.sources.feeds import table_path
from retailpulse.sources.grid import SheetUnreadable, conform, read_grid, read_grid_table
from retailpulse.sources.tables import VersionedTable, new_run_folder


@dataclass(frozen=True)
class LookupSpec:
    """A lookup sheet: its name, (normalised header, column) pairs in output order, and the name
    given to the sheet's first column, if any."""

    sheet: str
    mapping: tuple[tuple[str, str], ...]
    first_column: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(out for _, out in self.mapping)

    @property
    def schema(self):
        return all_string_schema(self.columns)


# District, state, tier and zone per postal code.
PINCODE = LookupSpec(
    "pincode",
    (("pincode", "pincode"), ("districtname", "districtname"), ("statename", "statename"), ("tier", "tier"), ("zones", "zones")),
)
# E-mail addresses allowed to see each buyer app's orders.
BUYER_ACCESS = LookupSpec(
    "buyer_access",
    (("bapid", "bapid"), ("emailaddress", "email_address"), ("tsp", "tsp"), ("updatedate", "update_date")),
)
# E-mail addresses allowed to see each seller app's orders.
SELLER_ACCESS = LookupSpec(
    "seller_access",
    (
        ("bppid", "bppid"),
        ("emailaddress", "email_address"),
        ("tsp", "tsp"),
        ("updatedate", "update_date"),
        ("tsp_secondary", "tsp_secondary"),
    ),
)
# Reason and attribution per cancellation code.
CANCELLATION_CODES = LookupSpec(
    "cancellation_codes",
    (
        ("code", "code"),
        ("reasonforcancellation", "reason_for_cancellation"),
        ("triggersrto", "is_triggers_rto"),
        ("by", "by"),
        ("attributedto", "attributed_to"),
        ("whetherapplicableforpartcancel", "whether_applicable_for_part_cancel"),
        ("sorting", "sorting"),
    ),
)
# Seller app master, its first column renamed to the seller app name.
SELLER_MASTER = LookupSpec(
    "seller_master",
    (
        ("seller_np_name", "seller_np_name"),
        ("sellernp", "seller_np"),
        ("updateddate", "updated_date"),
        ("snpmask", "snp_mask"),
        ("tsppowered", "tsp_powered"),
        ("spocemail", "spoc_email"),
    ),
    first_column="seller_np_name",
)
# Buyer app master, its first column renamed to the buyer app name.
BUYER_MASTER = LookupSpec(
    "buyer_master",
    (
        ("buyer_np_name", "buyer_np_name"),
        ("buyernp", "buyer_np"),
        ("updateddate", "updated_date"),
        ("bnpmask", "bnp_mask"),
        ("domain", "domain"),
        ("tsppowered", "tsp_powered"),
        ("spocemail", "spoc_email"),
    ),
    first_column="buyer_np_name",
)

LOOKUPS = (PINCODE, BUYER_ACCESS, SELLER_ACCESS, CANCELLATION_CODES, SELLER_MASTER, BUYER_MASTER)


def lookup_rows(grid: DataFrame, spec: LookupSpec) -> DataFrame:
    """The lookup's rows with their sheet ``row_no``, repeats kept."""
    return conform(grid, spec.sheet, spec.mapping, spec.first_column)


def lookup_by(grid: DataFrame, spec: LookupSpec, key: str) -> DataFrame:
    """One lookup row per non-NULL ``key`` value: the one nearest the top of the sheet."""
    rows = lookup_rows(grid, spec).where(F.col(key).isNotNull())
    return keep_first(rows, [key], [F.col("row_no")]).drop("row_no")


def refresh_lookup(grid: DataFrame, spec: LookupSpec, table: VersionedTable) -> tuple[int, str] | None:
    """Replace the lookup table with the sheet's rows.

    Creates the table with its fixed schema when missing.  Returns the new version, or None when
    the sheet cannot be read or has no data rows (the stored table is then left as it was).
    """
    table.ensure()
    try:
        rows = lookup_rows(grid, spec).drop("row_no")
    except SheetUnreadable:
        return None
    if rows.isEmpty():
        return None
    return table.write(rows)


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_grid_table(spark, table_path(data_dir, "sheet_grid"))


def load_lookup(spark: SparkSession, data_dir: str, spec: LookupSpec, root: str | None = None) -> DataFrame:
    """Refresh one lookup from ``sheet_grid`` into its table below ``root`` (default: a new folder);
    return it."""
    table = VersionedTable(spark, f"{root or new_run_folder(spark, 'lookup_' + spec.sheet)}/{spec.sheet}", spec.schema)
    refresh_lookup(_grid(spark, data_dir), spec, table)
    return table.read()


def load_pincode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """District, state, tier and zone per pincode, from the 'pincode' sheet."""
    return load_lookup(spark, data_dir, PINCODE)


def load_buyer_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer-app access grants, from the 'buyer_access' sheet."""
    return load_lookup(spark, data_dir, BUYER_ACCESS)


def load_seller_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller-app access grants, from the 'seller_access' sheet."""
    return load_lookup(spark, data_dir, SELLER_ACCESS)


def load_cancellation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation code reasons and attributions, from the 'cancellation_codes' sheet."""
    return load_lookup(spark, data_dir, CANCELLATION_CODES)


def load_seller_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller app master, from the 'seller_master' sheet."""
    return load_lookup(spark, data_dir, SELLER_MASTER)


def load_buyer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer app master, from the 'buyer_master' sheet."""
    return load_lookup(spark, data_dir, BUYER_MASTER)


def read_sheet_grid(spark: SparkSession, data_dir: str, sheet: str = "pincode") -> DataFrame:
    """Named cells of one sheet of ``sheet_grid`` (default: the pincode sheet)."""
    return read_grid(_grid(spark, data_dir), sheet)


def duplicate_pincodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pincodes held by two or more lookup rows, with their row and district counts."""
    rows = lookup_rows(_grid(spark, data_dir), PINCODE).where(F.col("pincode").isNotNull())
    return (
        rows.groupBy("pincode")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("districtname").alias("n_districts"))
        .where(F.col("n_rows") >= 2)
    )
