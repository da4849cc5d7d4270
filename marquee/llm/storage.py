"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.session import scratch_folder


def materialized(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame once to the shared scratch folder and read it back.

    Later steps start from the written table, also after executors are lost.
    """
    folder = scratch_folder(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
