"""CSV exports of the marts, their reload with the dashboard's coercion, and brief files.

The exports are small by construction (one row per day, per day and asset, or
a top-k of wallets), so each is written as a single file. Amounts are written as plain decimal text, because the
CSV writer would print a small decimal in exponent form.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stablelens.operators.reporting import FLOW_NUMBERS, NETWORK_NUMBERS, SHARE_NUMBERS, WALLET_NUMBERS, MartSet

# Export file names, one per mart, as the dashboard and the brief look for them.
EXPORT_FILES = {
    "network": "daily_network_activity.csv",
    "flows": "stablecoin_daily_flows.csv",
    "share": "stablecoin_network_share.csv",
    "wallets": "stablecoin_wallet_activity.csv",
}

COUNT_COLUMNS = {
    "block_count", "transaction_count", "active_senders", "active_receivers", "successful_transaction_count",
    "transfer_count", "active_wallet_count", "mint_event_count", "burn_event_count", "stablecoin_transfer_count",
    "stablecoin_transaction_count", "stablecoin_active_wallet_count", "network_transaction_count", "active_days",
}

BRIEF_JSON = "llm_context.json"
BRIEF_MARKDOWN = "weekly_brief.md"


def _plain_text(df: DataFrame) -> DataFrame:
    """Decimals as plain text with every digit; other columns unchanged."""
    return df.select(*[
        F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ])


def _write_file(writer: DataFrameWriter, path: str) -> None:
    """Write one part with ``writer`` and put it in place as the plain file ``path``, replacing an earlier one.

    The file appears whole or not at all, on any storage that Spark writes to.
    """
    spark = writer._spark
    parts = f"{path}.parts-{uuid.uuid4().hex}"
    writer.save(parts)
    fs_classes = spark._jvm.org.apache.hadoop.fs
    folder = fs_classes.Path(parts)
    settings = spark._jsc.hadoopConfiguration()
    store = folder.getFileSystem(settings)
    (part,) = [f.getPath() for f in store.listStatus(folder) if f.getPath().getName().startswith("part-")]
    rename = getattr(fs_classes, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    fs_classes.FileContext.getFileContext(store.getUri(), settings).rename(part, store.makeQualified(fs_classes.Path(path)), replace)
    store.delete(folder, True)


def write_csv(df: DataFrame, path: str) -> None:
    """One ordered CSV file with a header and every text as it is; ``df`` must be small (an export)."""
    _write_file(_plain_text(df).coalesce(1).write.format("csv").options(
        header=True, escape='"', encoding="UTF-8", dateFormat="yyyy-MM-dd", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False), path)


def export_marts_csv(exports: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write the network, flows, share and wallet exports under ``folder``.

    ``exports`` maps ``network``, ``flows``, ``share`` and ``wallets`` to the
    ordered export DataFrames. Returns ``(file_name, row_count)`` counted from
    the written files.
    """
    spark = next(iter(exports.values())).sparkSession
    counts = []
    for key, file_name in EXPORT_FILES.items():
        path = f"{folder.rstrip('/')}/{file_name}"
        write_csv(exports[key], path)
        counts.append(read_export_text(spark, path).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(file_name).alias("file_name"), "row_count"))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """An export read back as text columns. A missing file raises."""
    return spark.read.option("header", "true").option("escape", '"').option("encoding", "UTF-8").csv(path)


def read_mart_exports(spark: SparkSession, folder: str) -> MartSet:
    """The four exports as text; all four must exist."""
    parts = {key: read_export_text(spark, f"{folder.rstrip('/')}/{name}") for key, name in EXPORT_FILES.items()}
    return MartSet(**parts)


def _number(text: Column, as_count: bool) -> Column:
    trimmed = F.trim(text)
    as_double = trimmed.try_cast("double")
    as_double = F.when(F.isnan(as_double), None).otherwise(as_double)
    if as_count:
        return F.coalesce(trimmed.try_cast("bigint"), as_double.try_cast("bigint"), F.lit(0).cast("bigint"))
    return F.coalesce(as_double, F.lit(0.0))


def coerce_text_mart(df: DataFrame, numbers) -> DataFrame:
    """Text mart to typed columns as the dashboard reads them.

    ``block_date`` that is not a date becomes NULL; each numeric column present
    becomes a number, counts as ``bigint`` and the rest as ``double``, with
    empty or non-numeric text as 0; ``is_contract`` is true only for ``true``
    or ``1`` in any letter case.
    """
    wanted = set(numbers)
    out = []
    for name in df.columns:
        c = F.col(name)
        if name == "block_date":
            c = F.trim(c).try_cast("date")
        elif name in wanted:
            c = _number(c, name in COUNT_COLUMNS)
        elif name == "is_contract":
            c = F.coalesce(F.lower(F.trim(c)).isin("true", "1"), F.lit(False))
        out.append(c.alias(name))
    return df.select(*out)


def coerce_text_marts(marts: MartSet) -> MartSet:
    return MartSet(
        network=coerce_text_mart(marts.network, NETWORK_NUMBERS),
        flows=coerce_text_mart(marts.flows, FLOW_NUMBERS),
        share=coerce_text_mart(marts.share, SHARE_NUMBERS),
        wallets=coerce_text_mart(marts.wallets, WALLET_NUMBERS),
    )


@dataclass(frozen=True)
class BriefFiles:
    json_path: str
    markdown_path: str


def write_brief_pack(brief: DataFrame, folder: str) -> BriefFiles:
    """Write the brief's JSON and Markdown, each with a last newline, as two text files."""
    base = folder.rstrip("/")
    paths = BriefFiles(f"{base}/{BRIEF_JSON}", f"{base}/{BRIEF_MARKDOWN}")
    for column, path in (("json", paths.json_path), ("markdown", paths.markdown_path)):
        _write_file(brief.select(F.col(column).alias("value")).coalesce(1).write.format("text").option("lineSep", "\n"), path)
    return paths
