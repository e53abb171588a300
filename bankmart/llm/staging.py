"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from bankmart.sources.store import checkpoint_root


def staged(df: DataFrame, label: str = "stage") -> DataFrame:
    """``df`` written once under the session's checkpoint folder and read again.

    Cuts the lineage, so later steps neither repeat the work nor depend on the executors that
    did it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
