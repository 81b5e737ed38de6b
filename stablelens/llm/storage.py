"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from stablelens.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and a table used twice is computed once.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stablelens-llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
