"""Binding the table names that rules use to DataFrames.

Rules name their table inside each reference (``t0.employees.ID``). A
:class:`Tables` maps such names to DataFrames:

* a name bound by the caller wins;
* ``x.csv`` falls back to ``x`` (one trailing ``.csv`` is stripped);
* otherwise the session catalog is asked for the whole name as one
  identifier, so ``legacy-hours`` or ``nation.v2`` is never read as a
  subtraction or a ``schema.table`` pair.
"""

from __future__ import annotations

import os
from typing import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


class UnknownTableError(KeyError):
    """No DataFrame is bound to the name and the catalog has no such table."""


def quote(name: str) -> str:
    """Backtick-quote an identifier so that Spark reads it as one name."""
    return "`" + name.replace("`", "``") + "`"


class Tables:
    """Resolves rule table names to DataFrames."""

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame] | None = None,
        *,
        use_catalog: bool = True,
    ):
        self.spark = spark
        self.frames = dict(frames or {})
        self.use_catalog = use_catalog

    def bind(self, name: str, df: DataFrame) -> "Tables":
        self.frames[name] = df
        return self

    def names(self) -> list[str]:
        return list(self.frames)

    def resolve(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if name.endswith(".csv") and name[: -len(".csv")] in self.frames:
            return self.frames[name[: -len(".csv")]]
        if self.use_catalog:
            for candidate in (name, name[: -len(".csv")] if name.endswith(".csv") else None):
                if candidate and self.spark.catalog.tableExists(quote(candidate)):
                    return self.spark.table(quote(candidate))
        raise UnknownTableError(name)


def parquet_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> Tables:
    """Bind each name to ``<data_dir>/<name>.parquet`` (read lazily by Spark)."""
    return Tables(
        spark,
        {n: spark.read.parquet(os.path.join(data_dir, f"{n}.parquet")) for n in names},
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
