"""Stored tables of the rating service, read from a folder of Parquet files.

Each table is one ``<name>.parquet`` under the folder given by the caller.
Reading is lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "ratings", "members", "titles", "rating_lines", "member_lines", "title_lines",
    "genres", "occupations", "purchases",
)

RATING_COLUMNS = ["file_name", "line_no", "user_id", "item_id", "rating", "ts", "loaded_at"]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load table ``name`` from folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratings")


def members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "members")


def titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "titles")


def genres(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "genres")


def occupations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "occupations")


def purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchases")


def rating_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rating_lines")


def member_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_lines")


def title_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_lines")
