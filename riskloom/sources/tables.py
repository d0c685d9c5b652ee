"""Access to the loan tables stored as Parquet in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import LABEL_INPUT_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def origination(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_origination")


def performance(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The monthly panel, projected early so the scan reads only what is needed."""
    df = read_table(spark, data_dir, "loan_performance")
    return df.select(*columns) if columns else df


def label_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six monthly columns the labels are built from."""
    return performance(spark, data_dir, LABEL_INPUT_COLUMNS)


def origination_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "origination_lines")


def performance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "performance_lines")
