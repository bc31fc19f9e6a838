"""Public entry points for checking rules against DataFrames."""

from __future__ import annotations

from typing import Mapping, Union

from pyspark.sql import DataFrame, SparkSession

from nogood.plans import skew, violation_plan
from nogood.plans.rule import Rule
from nogood.sources.tables import Tables

TableArg = Union[DataFrame, Tables, Mapping[str, DataFrame], None]


def _resolver(spark: SparkSession, tables: TableArg):
    if isinstance(tables, DataFrame):
        df = tables
        return lambda _name: df
    if isinstance(tables, Tables):
        return tables.resolve
    return Tables(spark, tables or {}).resolve


def violations(
    tables: TableArg,
    rule: Union[Rule, str],
    *,
    all_columns: bool = False,
    label: bool = False,
    row_id: str | None = None,
    multi_table: bool = False,
    constants: bool = False,
    skew_options: skew.SkewOptions | None = None,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Rows (or pairs, triples, ...) of rows that together break ``rule``.

    ``tables`` is one DataFrame (every name in the rule binds to it), a
    :class:`~nogood.sources.tables.Tables` resolver, or a name-to-DataFrame
    mapping backed by the session catalog. The result has one column
    ``<variable>_<column>`` per variable and mentioned column (variables in
    string order, columns in first-mention order), or every column of each
    variable's row with ``all_columns``; ``label`` adds a last column
    ``rule`` naming the rule. ``row_id`` excludes pairs of rows that share
    that identifier (a row with itself or with its copies). ``multi_table``
    and ``constants`` admit rules beyond the base language: variables bound
    to different tables, and literal constants.
    """
    if isinstance(rule, str):
        rule = Rule.parse(rule, constants=constants)
    if spark is None:
        spark = tables.sparkSession if isinstance(tables, DataFrame) else SparkSession.active()
    return violation_plan.build(
        rule,
        _resolver(spark, tables),
        all_columns=all_columns,
        label=label,
        row_id=row_id,
        multi_table=multi_table,
        skew_options=skew_options,
    )


def check_rule(spark: SparkSession, rule_text: str, tables: TableArg = None, **options) -> DataFrame:
    """Parse one rule, validate it, and return its violations (see :func:`violations`)."""
    return violations(tables, rule_text, spark=spark, **options)
