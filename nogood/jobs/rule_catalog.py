"""Jobs over the rule catalog ``dc_rules``: parse, reject, validate, describe.

Each job reads ``dc_rules`` (and ``column_catalog`` where declared types
matter) from ``data_dir``. Results with array values are flattened to plain
columns (lists joined by commas) so they can be written anywhere.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nogood.functions import grammar
from nogood.operators import rule_cover, rule_table
from nogood.session import run_dir
from nogood.sources.tables import read_table


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dc_rules")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_table.valid_rules(rule_table.parse_rules(_rules(spark, data_dir)))


def rules_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per predicate of every rule that parses (tables not checked)."""
    return rule_table.flatten_predicates(rule_table.parse_rules(_rules(spark, data_dir)))


def rules_syntax_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules whose text is NULL or malformed, returned instead of failing the job."""
    return rule_table.syntax_errors(_rules(spark, data_dir))


def rules_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed rule marked 'ok', or 'multi_table' when it names several tables."""
    return rule_table.validate_rules(rule_table.parse_rules(_rules(spark, data_dir)))


def rules_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table, variables and columns each valid rule reads."""
    return rule_table.rule_footprint(_valid(spark, data_dir))


def rules_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical text per parsed rule: no comments, no whitespace."""
    return rule_table.normalize_rules(rule_table.parse_rules(_rules(spark, data_dir)))


def rules_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules stating the same predicate set share one canonical id."""
    return rule_table.duplicate_rules(rule_table.parse_rules(_rules(spark, data_dir)))


def rules_classify_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """The constraint family of each valid rule, read from its shape."""
    return rule_table.classify_rules(_valid(spark, data_dir))


def rules_column_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table column, how many valid rules reference it."""
    return rule_table.column_usage(_valid(spark, data_dir))


def rules_contradictory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rules that can never be violated because their predicates conflict."""
    return rule_table.contradictory_rules(_valid(spark, data_dir))


def rules_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rules checked against declared column types."""
    catalog = read_table(spark, data_dir, "column_catalog")
    return rule_table.schema_check(_valid(spark, data_dir), catalog)


def ingest_rules(rules: DataFrame, out_dir: str) -> DataFrame:
    """Load a rule catalog into three tables under ``out_dir``.

    ``status`` has one row per rule (``rule_id, status``); ``predicates`` has
    one record per predicate of each 'ok' rule; ``quarantine`` holds the other
    rules with their text and the reason. ``out_dir`` is a new folder. Returns ``status``.
    """
    spark = rules.sparkSession
    checked = rule_table.ingest_status(rules).cache()
    try:
        checked.select("rule_id", "status").write.parquet(
            os.path.join(out_dir, "status")
        )
        ok = checked.where(F.col("status") == "ok").select(
            "rule_id", grammar.predicates(F.col("rule_text")).alias("predicates")
        )
        rule_table.flatten_predicates(ok).write.parquet(
            os.path.join(out_dir, "predicates")
        )
        checked.where(F.col("status") != "ok").select("rule_id", "rule_text", "status").write.parquet(
            os.path.join(out_dir, "quarantine")
        )
    finally:
        checked.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "status"))


def rules_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate every catalog rule; keep the good, quarantine the rest."""
    return ingest_rules(_rules(spark, data_dir), run_dir(spark, "rules_ingest"))


def rules_redundant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rules that a more general rule covers, so that only the others need checking."""
    return rule_cover.redundant_rules(_valid(spark, data_dir))
