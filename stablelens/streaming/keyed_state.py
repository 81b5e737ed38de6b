"""The newest state of every key that a stream changes, as files that a repeated micro-batch writes alike."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

COMPACT_EVERY = 50


@dataclass(frozen=True)
class KeyedState:
    """Rows of ``columns``, at most one for each ``key``.

    Every batch adds the rows that it changed to a log, in a partition of its own. Each ``compact_every`` batches all newest rows are written
    together, so reading the state costs that snapshot and the few batches after it.
    """

    spark: SparkSession
    path: str
    key: str
    columns: str
    compact_every: int = COMPACT_EVERY

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def _rows(self, kind: str, batch_id: int | None) -> DataFrame:
        """What earlier batches than ``batch_id``, or all, have written of one kind."""
        schema = self.schema.add("batch_id", LongType())
        try:
            rows = self.spark.read.schema(schema).parquet(f"{self.path}/{kind}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        return rows if batch_id is None else rows.where(F.col("batch_id") < batch_id)

    def before(self, batch_id: int | None = None) -> DataFrame:
        """Each key's newest row from before a batch; without one, the newest of all."""
        snapshots = self._rows("snapshots", batch_id)
        last = snapshots.agg(F.max("batch_id").alias("id")).first()["id"]
        last = -1 if last is None else last
        rows = snapshots.where(F.col("batch_id") == last).unionByName(self._rows("changes", batch_id).where(F.col("batch_id") > last))
        newest = rows.groupBy(self.key).agg(F.max_by(F.struct(*self.schema.fieldNames()), "batch_id").alias("row"))
        return newest.select("row.*")

    def write(self, changed: DataFrame, batch_id: int) -> None:
        self._put(changed, "changes", batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self._put(self.before(batch_id + 1), "snapshots", batch_id)

    def _put(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/{kind}/batch_id={batch_id}")
