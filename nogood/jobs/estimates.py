"""Sizes of an expensive rule's violation set on the planet catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nogood.operators import catalog_check, estimates
from nogood.plans.rule import Rule
from nogood.sources.tables import read_table

# No planet may have at least as many moons, no longer period and another type.
MOONS_PERIOD_TYPE = (
    "¬(t0.exoplanets.ConfirmedMoons>=t1.exoplanets.ConfirmedMoons"
    "^t0.exoplanets.OrbitalPeriod<=t1.exoplanets.OrbitalPeriod"
    "^t0.exoplanets.Type<>t1.exoplanets.Type)"
)


def approx_violation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of violating ordered pairs, counted without forming them."""
    planets = read_table(spark, data_dir, "exoplanets")
    counted = catalog_check.count_violations(Rule.parse(MOONS_PERIOD_TYPE), lambda _: planets)
    return counted.select(F.col("violations").cast("double").alias("violations"))


def approx_violating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct planets (rid) in some violation, within 5% at 95%."""
    planets = read_table(spark, data_dir, "exoplanets")
    return estimates.estimate_involved_rows(Rule.parse(MOONS_PERIOD_TYPE), planets, "rid")
