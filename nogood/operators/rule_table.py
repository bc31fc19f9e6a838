"""Jobs over a table of rules: parse, reject, validate and describe them.

Rules arrive by the thousand from discovery tools and people, so they are
handled as data: every function here is a column expression or an
aggregation over a DataFrame of ``rule_id, rule_text`` rows. No rule is
parsed on the driver and no UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.functions import grammar
from nogood.functions.grammar import OUTCOMES

PREDICATE_COLUMNS = [
    "rule_id", "pos",
    "left_variable", "left_table", "left_column",
    "op",
    "right_variable", "right_table", "right_column",
]


# --------------------------------------------------------------------- parsing


def parse_rules(rules: DataFrame, text: str = "rule_text") -> DataFrame:
    """``rule_id, predicates`` for every rule whose text parses in full."""
    return rules.where(grammar.parses(F.col(text))).select(
        "rule_id", grammar.predicates(F.col(text)).alias("predicates")
    )


def flatten_predicates(parsed: DataFrame) -> DataFrame:
    """One row per predicate: ``rule_id, pos, left_*, op, right_*``."""
    return parsed.select("rule_id", F.inline("predicates")).select(*PREDICATE_COLUMNS)


def syntax_errors(rules: DataFrame, text: str = "rule_text") -> DataFrame:
    """Rules whose text is NULL or does not parse, with the text unchanged."""
    return rules.where(~grammar.parses(F.col(text))).select("rule_id", text)


# ------------------------------------------------------------------ validation


def _tables_of(preds: Column) -> Column:
    return F.array_distinct(
        F.flatten(F.transform(preds, lambda p: F.array(p["left_table"], p["right_table"])))
    )


def _variables_of(preds: Column) -> Column:
    return F.array_sort(
        F.array_distinct(
            F.flatten(F.transform(preds, lambda p: F.array(p["left_variable"], p["right_variable"])))
        )
    )


def _columns_of(preds: Column) -> Column:
    """Distinct columns in first-mention order, each predicate's left side first."""
    return F.array_distinct(
        F.flatten(F.transform(preds, lambda p: F.array(p["left_column"], p["right_column"])))
    )


def rule_status(preds: Column) -> Column:
    """'empty' (no predicate), 'multi_table' (tables differ as written) or 'ok'."""
    return (
        F.when(F.size(preds) == 0, F.lit("empty"))
        .when(F.size(_tables_of(preds)) > 1, F.lit("multi_table"))
        .otherwise(F.lit("ok"))
    )


def validate_rules(parsed: DataFrame) -> DataFrame:
    """``rule_id, status`` per parsed rule."""
    return parsed.select("rule_id", rule_status(F.col("predicates")).alias("status"))


def valid_rules(parsed: DataFrame) -> DataFrame:
    """Parsed rules that name exactly one table (compared as written)."""
    return parsed.where(rule_status(F.col("predicates")) == "ok")


def rule_footprint(valid: DataFrame) -> DataFrame:
    """``rule_id, table_name, variables, columns`` that each valid rule reads."""
    preds = F.col("predicates")
    return valid.select(
        "rule_id",
        grammar.strip_csv(preds[0]["left_table"]).alias("table_name"),
        F.array_join(_variables_of(preds), ",").alias("variables"),
        F.array_join(_columns_of(preds), ",").alias("columns"),
    )


def normalize_rules(parsed: DataFrame) -> DataFrame:
    """``rule_id, canonical``: the rule text without comments or whitespace."""
    return parsed.select("rule_id", grammar.canonical_text(F.col("predicates")).alias("canonical"))


def duplicate_rules(parsed: DataFrame) -> DataFrame:
    """``rule_id, canonical_id``: rules stating the same set of predicates share
    the smallest ``rule_id`` of their group. Order and repeats are ignored;
    variables are not renamed.
    """
    keyed = parsed.select(
        "rule_id",
        F.array_sort(F.array_distinct(F.transform("predicates", grammar.predicate_text))).alias("key"),
    )
    groups = keyed.groupBy("key").agg(F.min("rule_id").alias("canonical_id"))
    return keyed.join(groups, "key").select("rule_id", "canonical_id")


# ------------------------------------------------------------------- families

_RANGE = ["<", "<=", ">", ">="]


def _cross(p: Column) -> Column:
    return p["left_variable"] != p["right_variable"]


def _cross_eq(p: Column) -> Column:
    return _cross(p) & (p["op"] == "==")


def rule_family(preds: Column) -> Column:
    """The constraint family of a valid rule, by shape; first match wins."""
    n_vars = F.size(_variables_of(preds))
    unique = F.forall(preds, lambda p: _cross_eq(p) & (p["left_column"] == p["right_column"]))
    some_eq = F.exists(preds, _cross_eq)
    fd = some_eq & F.forall(preds, lambda p: _cross_eq(p) | (p["op"] == "<>"))
    od = (
        some_eq
        & F.forall(preds, lambda p: _cross_eq(p) | p["op"].isin(*_RANGE))
        & F.exists(preds, lambda p: ~_cross_eq(p) & p["op"].isin(*_RANGE))
    )
    return (
        F.when(n_vars == 1, F.lit("single_tuple"))
        .when(n_vars >= 3, F.lit("nary"))
        .when(~F.exists(preds, _cross), F.lit("disconnected"))
        .when(unique, F.lit("unique"))
        .when(fd, F.lit("functional_dependency"))
        .when(~some_eq, F.lit("inequality_only"))
        .when(od, F.lit("order_dependency"))
        .otherwise(F.lit("other"))
    )


def classify_rules(valid: DataFrame) -> DataFrame:
    """``rule_id, family`` per valid rule."""
    return valid.select("rule_id", rule_family(F.col("predicates")).alias("family"))


# --------------------------------------------------------------- column usage


def column_usage(valid: DataFrame) -> DataFrame:
    """``table_name, column_name, rules``: valid rules referencing each column."""
    per_rule = valid.select(
        "rule_id",
        grammar.strip_csv(F.col("predicates")[0]["left_table"]).alias("table_name"),
        F.explode(_columns_of(F.col("predicates"))).alias("column_name"),
    )
    return per_rule.groupBy("table_name", "column_name").agg(
        F.countDistinct("rule_id").alias("rules")
    )


# -------------------------------------------------------------- contradictions

def _mirror(mask: Column) -> Column:
    return F.array(*[F.lit(m) for m in grammar.MIRRORED])[mask]


def allowed_outcomes(valid: DataFrame) -> DataFrame:
    """``rule_id, left_variable, left_column, right_variable, right_column,
    outcomes``: what all predicates on two references allow together.

    One row per pair of references, the smaller one on the left. A reference
    against itself allows only eq. No chaining through third references.
    """
    outcome = F.create_map(*[x for k, v in OUTCOMES.items() for x in (F.lit(k), F.lit(v))])
    preds = valid.select("rule_id", F.explode("predicates").alias("p"))
    left = F.struct(F.col("p.left_variable").alias("variable"), F.col("p.left_column").alias("column"))
    right = F.struct(F.col("p.right_variable").alias("variable"), F.col("p.right_column").alias("column"))
    mask = outcome[F.col("p.op")]
    oriented = preds.select(
        "rule_id",
        F.least(left, right).alias("a"),
        F.greatest(left, right).alias("b"),
        F.when(left > right, _mirror(mask)).otherwise(mask).alias("mask"),
    ).withColumn(
        "mask", F.when(F.col("a") == F.col("b"), F.col("mask").bitwiseAND(F.lit(2))).otherwise(F.col("mask"))
    )
    return oriented.groupBy("rule_id", "a", "b").agg(F.bit_and("mask").alias("outcomes")).select(
        "rule_id",
        F.col("a.variable").alias("left_variable"), F.col("a.column").alias("left_column"),
        F.col("b.variable").alias("right_variable"), F.col("b.column").alias("right_column"),
        "outcomes",
    )


def contradictory_rules(valid: DataFrame) -> DataFrame:
    """``rule_id, contradictory``: some pair of references has no outcome that
    all its predicates allow, so the rule can never be violated.
    """
    per_rule = allowed_outcomes(valid).groupBy("rule_id").agg(F.max(F.col("outcomes") == 0).alias("contradictory"))
    return valid.select("rule_id").join(per_rule, "rule_id", "left").select(
        "rule_id", F.coalesce("contradictory", F.lit(False)).alias("contradictory")
    )


# --------------------------------------------------------------- schema check

# Type families whose members compare with each other.
TYPE_FAMILIES = {
    "int": "numeric", "bigint": "numeric", "double": "numeric",
    "smallint": "numeric", "tinyint": "numeric", "float": "numeric",
    "string": "string",
    "date": "temporal", "timestamp": "temporal", "timestamp_ntz": "temporal",
    "boolean": "boolean",
}


def type_family(data_type: Column) -> Column:
    m = F.create_map(*[x for k, v in TYPE_FAMILIES.items() for x in (F.lit(k), F.lit(v))])
    t = F.lower(data_type)
    return F.coalesce(m[t], F.when(t.startswith("decimal"), F.lit("numeric")), t)


def schema_check(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """``rule_id, status`` against declared columns: 'unknown_table',
    'unknown_column', 'type_mismatch' or 'ok' (first that applies).

    ``catalog`` has ``table_name, column_name, data_type``; a column's types
    are those of all its entries, and a predicate is comparable when some
    pair of its sides' types shares a family.
    """
    families = catalog.groupBy("table_name", "column_name").agg(
        F.collect_set(type_family(F.col("data_type"))).alias("families")
    )
    known_tables = catalog.select("table_name").distinct().withColumn("known", F.lit(True))
    preds = valid.select(
        "rule_id",
        F.explode("predicates").alias("p"),
    ).select(
        "rule_id",
        F.col("p.pos").alias("pos"),
        grammar.strip_csv(F.col("p.left_table")).alias("table_name"),
        F.col("p.left_column").alias("lcol"),
        F.col("p.right_column").alias("rcol"),
    )
    lf = families.select(
        "table_name", F.col("column_name").alias("lcol"), F.col("families").alias("lfam")
    )
    rf = families.select(
        "table_name", F.col("column_name").alias("rcol"), F.col("families").alias("rfam")
    )
    joined = (
        preds.join(known_tables, "table_name", "left")
        .join(lf, ["table_name", "lcol"], "left")
        .join(rf, ["table_name", "rcol"], "left")
    )
    flags = joined.groupBy("rule_id").agg(
        F.max(F.col("known").isNull()).alias("no_table"),
        F.max(F.col("lfam").isNull() | F.col("rfam").isNull()).alias("no_column"),
        F.max(
            F.coalesce(F.size(F.array_intersect("lfam", "rfam")) == 0, F.lit(False))
        ).alias("mismatch"),
    )
    status = (
        F.when(F.col("no_table"), F.lit("unknown_table"))
        .when(F.col("no_column"), F.lit("unknown_column"))
        .when(F.col("mismatch"), F.lit("type_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return flags.select("rule_id", status.alias("status"))


# --------------------------------------------------------------------- ingest


def ingest_status(rules: DataFrame) -> DataFrame:
    """``rule_id, status`` for every rule: 'null_text', 'syntax_error',
    'multi_table' or 'ok'."""
    text = F.col("rule_text")
    preds = grammar.predicates(text)
    status = (
        F.when(text.isNull(), F.lit("null_text"))
        .when(~grammar.parses(text), F.lit("syntax_error"))
        .otherwise(rule_status(preds))
    )
    return rules.select("rule_id", "rule_text", status.alias("status"))
