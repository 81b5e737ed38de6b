"""Readers for the raw chain tables and the tracked-asset registry.

Every table is read with the schema declared in :mod:`stablelens.schemas`.
Self-describing formats (Parquet, ORC) keep their stored types only long
enough to be conformed: a declared text column that a source delivers as
numbers is read as the numbers' decimal text, and a time without zone is read
as UTC. Text formats get the declared schema up front, so nothing is inferred.
Only the declared columns are selected, which lets Spark prune the rest at the
scan.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StringType, StructType, TimestampNTZType, TimestampType

from stablelens import schemas

log = logging.getLogger(__name__)

_SELF_DESCRIBING = {"parquet", "orc"}


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Where ``name`` lives under ``location``: ``<location>/<name>.<fmt>``."""
    return f"{location.rstrip('/')}/{name}.{fmt}"


def _conform_column(column: Column, stored, declared) -> Column:
    if stored == declared:
        return column
    if isinstance(declared, StringType):
        if isinstance(stored, (DecimalType, DoubleType, FloatType)):
            # A whole number is written in plain digits, without a fraction or an exponent.
            whole = column.try_cast("decimal(38,0)")
            return F.when(whole == column, whole.cast("string")).otherwise(column.cast("string"))
        return column.cast("string")
    if isinstance(declared, TimestampType) and isinstance(stored, TimestampNTZType):
        return F.convert_timezone(F.lit("UTC"), F.current_timezone(), column).cast(TimestampType())
    return column.cast(declared)


def conform(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` in declared order and types."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise ValueError(f"{name} lacks declared columns: {', '.join(missing)}")
    return df.select(
        *[_conform_column(F.col(f.name), stored[f.name], f.dataType).alias(f.name) for f in schema.fields]
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", name: str = "table"
) -> DataFrame:
    """Read one table file or folder with a declared schema."""
    if fmt == "table":
        return conform(spark.table(path), schema, name)
    if fmt in _SELF_DESCRIBING:
        return conform(spark.read.format(fmt).load(path), schema, name)
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"')
    return reader.load(path)


def read_chain_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one of ``blocks``, ``transactions``, ``receipts``, ``token_transfers``, ``accounts``.

    ``fmt="table"`` reads ``<location>.<name>`` from the catalog instead of a file.
    """
    if name not in schemas.CHAIN_TABLES:
        raise ValueError(f"unknown chain table {name!r}")
    path = f"{location}.{name}" if fmt == "table" else table_path(location, name, fmt)
    return read_table(spark, path, schemas.CHAIN_TABLES[name], fmt, name)


class ChainTables:
    """The five raw chain tables of one location, each read on first use.

    A job that needs only transfers never opens the other tables, so it pays
    for neither their file listing nor their footers.
    """

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet") -> None:
        self._spark, self._location, self._fmt = spark, location, fmt
        self._read: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = read_chain_table(self._spark, self._location, name, self._fmt)
        return self._read[name]

    @property
    def blocks(self) -> DataFrame:
        return self.table("blocks")

    @property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @property
    def receipts(self) -> DataFrame:
        return self.table("receipts")

    @property
    def token_transfers(self) -> DataFrame:
        return self.table("token_transfers")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in schemas.CHAIN_TABLES]


def read_chain_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> ChainTables:
    return ChainTables(spark, location, fmt)


def scan_chain_tables(chain: ChainTables) -> DataFrame:
    """Row count of every raw chain table, dirty rows included; nothing is parsed."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in chain.items()]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def read_asset_registry(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Load the tracked-asset registry as stored, with declared types."""
    if fmt is None:
        fmt = "csv" if path.lower().endswith(".csv") else "parquet"
    return read_table(spark, path, schemas.ASSET_REGISTRY, fmt, "monitored_assets")


def usable_decimals(decimals: Column) -> Column:
    """Token amounts stay exact at 18 places only for 0 to 18 decimals."""
    return decimals.between(0, 18)


@dataclass(frozen=True)
class RegistryLoad:
    """Registry rows split into those kept and those set aside."""

    accepted: DataFrame
    rejected: DataFrame


def load_asset_registry(registry: DataFrame) -> RegistryLoad:
    """Keep rows whose decimals allow exact amounts; set the rest aside.

    Values are kept exactly as stored. Rows with NULL decimals or decimals
    outside 0 to 18 go to ``rejected``.
    """
    ok = usable_decimals(F.col("decimals"))
    return RegistryLoad(
        accepted=registry.where(ok),
        rejected=registry.where(~F.coalesce(ok, F.lit(False))),
    )


def report_rejected_registry_rows(load: RegistryLoad) -> int:
    """Log every rejected registry row, one at a time, and return how many there are."""
    count = 0
    for count, row in enumerate(load.rejected.toLocalIterator(), 1):
        log.warning("registry row rejected, decimals %s cannot stay exact at 18 places: %s",
                    row["decimals"], row.asDict())
    return count
