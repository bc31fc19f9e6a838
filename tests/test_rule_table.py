"""Rule-table jobs on a hand-written corpus of good and malformed rules."""

import pytest
from pyspark.sql import functions as F

from nogood.operators import rule_table
from nogood.plans.rule import Rule, RuleSyntaxError

# Rule texts written for the test: valid rules of several shapes, then
# malformed ones, each breaking one part of the grammar.
CORPUS = [
    (1, "¬(t0.nation.n_regionkey==t1.nation.n_regionkey^t0.nation.n_name<>t1.nation.n_name)", "ok"),
    (2, "¬(t0.supplier.csv.s_nationkey==t1.supplier.csv.s_nationkey^t0.supplier.csv.s_acctbal>t1.supplier.csv.s_acctbal)", "ok"),
    (3, "¬(t0.nation-v2.n_nationkey<=t0.nation-v2.n_regionkey)", "ok"),
    (4, "¬ ( t2 . nation . n_regionkey >= t10.nation.n_nationkey )", "ok"),
    (5, "// a^b\n¬(t0.nation.n_regionkey==t1.nation.n_regionkey // c\n^t1.nation.n_nationkey<t2.nation.n_regionkey)", "ok"),
    (6, "¬(t0.nation.n_regionkey==t1.region.r_regionkey)", "multi_table"),
    (7, "¬(t0.nation.n_name==t1.nation.csv.n_name)", "multi_table"),
    (8, "¬()", "syntax_error"),
    (9, "¬(t0.nation.n_nationkey<18)", "syntax_error"),
    (10, "¬(t0.nation.n_name!=t1.nation.n_name)", "syntax_error"),
    (11, "¬(t0.nation.n_name=t1.nation.n_name)", "syntax_error"),
    (12, "(t0.nation.n_name==t1.nation.n_name)", "syntax_error"),
    (13, "¬(t0.n_name==t1.n_name)", "syntax_error"),
    (14, "¬(t0.a.b.c.d==t1.a.b.c.d)", "syntax_error"),
    (15, "¬(T0.nation.n_name==t1.nation.n_name)", "syntax_error"),
    (16, "¬(t0.nation.n name==t1.nation.n_name)", "syntax_error"),
    (17, "¬(t0.nation.n_name==t1.nation.n_name) // end", "syntax_error"),
    (18, "¬(t0.nation.n_name==t1.nation.n_name^)", "syntax_error"),
    (19, "¬(t0.nation.n_name==t1.nation.n_name)[ε=0.01]", "syntax_error"),
    (20, None, "null_text"),
    (21, "¬(t0.nation.n_name==t1.nation.n_name∧t0.nation.n_nationkey==t1.nation.n_nationkey)", "syntax_error"),
    (22, "¬(\xa0t0.nation.n_name==t1.nation.n_name)", "syntax_error"),
]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame([(i, t) for i, t, _ in CORPUS], "rule_id bigint, rule_text string")


def test_ingest_status(rules):
    got = {r.rule_id: r.status for r in rule_table.ingest_status(rules).collect()}
    assert got == {i: s for i, _, s in CORPUS}


def test_syntax_errors_keep_text(rules):
    got = {r.rule_id: r.rule_text for r in rule_table.syntax_errors(rules).collect()}
    assert got == {i: t for i, t, s in CORPUS if s in ("syntax_error", "null_text")}


def test_parse_records(rules):
    flat = rule_table.flatten_predicates(rule_table.parse_rules(rules))
    rows = {(r.rule_id, r.pos): r for r in flat.collect()}
    assert len(rows) == 10
    r = rows[(4, 0)]
    assert (r.left_variable, r.left_table, r.left_column, r.op) == ("t2", "nation", "n_regionkey", ">=")
    assert (r.right_variable, r.right_column) == ("t10", "n_nationkey")
    assert rows[(2, 0)].left_table == "supplier.csv"
    assert rows[(5, 1)].left_variable == "t1" and rows[(5, 1)].op == "<"


def test_footprint(rules):
    valid = rule_table.valid_rules(rule_table.parse_rules(rules))
    got = {r.rule_id: (r.table_name, r.variables, r.columns) for r in rule_table.rule_footprint(valid).collect()}
    assert got == {
        1: ("nation", "t0,t1", "n_regionkey,n_name"),
        2: ("supplier", "t0,t1", "s_nationkey,s_acctbal"),
        3: ("nation-v2", "t0", "n_nationkey,n_regionkey"),
        4: ("nation", "t10,t2", "n_regionkey,n_nationkey"),
        5: ("nation", "t0,t1,t2", "n_regionkey,n_nationkey"),
    }


def test_python_parser_agrees_with_spark(spark, sf001, odd):
    for folder in (sf001, odd):
        rules = spark.read.parquet(f"{folder}/dc_rules.parquet")
        parsed = {r.rule_id: r.predicates for r in rule_table.parse_rules(rules).collect()}
        for row in rules.collect():
            if row.rule_id in parsed:
                want = Rule.from_records(p.asDict() for p in parsed[row.rule_id])
                assert Rule.parse(row.rule_text).predicates == want.predicates
            else:
                with pytest.raises(RuleSyntaxError):
                    Rule.parse(row.rule_text)


def test_normalized_text_parses_to_the_same_rule(spark, sf001):
    rules = spark.read.parquet(f"{sf001}/dc_rules.parquet")
    parsed = rule_table.parse_rules(rules)
    for row in rule_table.normalize_rules(parsed).join(parsed, "rule_id").collect():
        assert Rule.parse(row.canonical).predicates == Rule.from_records(
            p.asDict() for p in row.predicates).predicates
        assert " " not in row.canonical and "//" not in row.canonical


def _one(spark, text):
    return spark.createDataFrame([(1, text)], "rule_id bigint, rule_text string")


@pytest.mark.parametrize("text,family", [
    ("¬(t0.x.a<t0.x.b)", "single_tuple"),
    ("¬(t0.x.a==t1.x.a^t1.x.a==t2.x.a)", "nary"),
    ("¬(t0.x.a==t0.x.b^t1.x.a>t1.x.b)", "disconnected"),
    ("¬(t0.x.a==t1.x.a^t0.x.b==t1.x.b)", "unique"),
    ("¬(t0.x.a==t1.x.a^t0.x.b<>t1.x.b)", "functional_dependency"),
    ("¬(t0.x.a==t1.x.b)", "functional_dependency"),
    ("¬(t0.x.a>=t1.x.a^t0.x.b<>t1.x.b)", "inequality_only"),
    ("¬(t0.x.k==t1.x.k^t0.x.a>t1.x.a^t0.x.b<t1.x.b)", "order_dependency"),
    ("¬(t0.x.k==t1.x.k^t0.x.a>t1.x.a^t0.x.b<>t1.x.b)", "other"),
])
def test_family(spark, text, family):
    valid = rule_table.valid_rules(rule_table.parse_rules(_one(spark, text)))
    assert rule_table.classify_rules(valid).collect()[0].family == family


@pytest.mark.parametrize("text,expected", [
    ("¬(t0.x.a==t1.x.a^t0.x.a<t1.x.a)", True),
    ("¬(t0.x.a<t1.x.a^t1.x.a<t0.x.a)", True),
    ("¬(t0.x.a<=t1.x.a^t1.x.a<=t0.x.a)", False),
    ("¬(t0.x.a<t0.x.a)", True),
    ("¬(t0.x.a<=t0.x.a)", False),
    ("¬(t0.x.a<>t1.x.a^t0.x.a==t1.x.a^t0.x.b==t1.x.b)", True),
    ("¬(t0.x.a<t1.x.b^t1.x.b<t2.x.a^t2.x.a<t0.x.a)", False),
])
def test_contradictory(spark, text, expected):
    valid = rule_table.valid_rules(rule_table.parse_rules(_one(spark, text)))
    assert rule_table.contradictory_rules(valid).collect()[0].contradictory is expected


def test_duplicates_ignore_order_and_repeats(spark):
    rules = spark.createDataFrame([
        (5, "¬(t0.x.a==t1.x.a^t0.x.b<>t1.x.b)"),
        (3, "¬( t0.x.b <> t1.x.b ^ t0.x.a == t1.x.a ^ t0.x.a==t1.x.a )"),
        (9, "¬(t1.x.a==t0.x.a^t0.x.b<>t1.x.b)"),
    ], "rule_id bigint, rule_text string")
    got = {r.rule_id: r.canonical_id for r in rule_table.duplicate_rules(rule_table.parse_rules(rules)).collect()}
    assert got == {5: 3, 3: 3, 9: 9}


def test_schema_check(spark):
    catalog = spark.createDataFrame([
        ("x", "a", "int"), ("x", "b", "string"), ("x", "c", "bigint"), ("x", "c", "string"),
        ("x", "d", "date"), ("x", "e", "timestamp"),
    ], "table_name string, column_name string, data_type string")
    rules = spark.createDataFrame([
        (1, "¬(t0.x.a==t1.x.c)"), (2, "¬(t0.y.a==t1.y.a)"), (3, "¬(t0.x.z==t1.x.a)"),
        (4, "¬(t0.x.a<t1.x.b)"), (5, "¬(t0.x.b==t1.x.c)"), (6, "¬(t0.x.csv.d<t1.x.csv.e)"),
    ], "rule_id bigint, rule_text string")
    valid = rule_table.valid_rules(rule_table.parse_rules(rules))
    got = {r.rule_id: r.status for r in rule_table.schema_check(valid, catalog).collect()}
    assert got == {1: "ok", 2: "unknown_table", 3: "unknown_column", 4: "type_mismatch", 5: "ok", 6: "ok"}


def test_column_usage_counts_rules_once(spark):
    rules = spark.createDataFrame([
        (1, "¬(t0.x.a==t1.x.a^t0.x.a<t1.x.b)"), (2, "¬(t0.x.csv.a==t1.x.csv.a)"), (3, "¬(t0.x.A==t1.x.A)"),
    ], "rule_id bigint, rule_text string")
    valid = rule_table.valid_rules(rule_table.parse_rules(rules))
    got = {(r.table_name, r.column_name): r.rules for r in rule_table.column_usage(valid).collect()}
    assert got == {("x", "a"): 2, ("x", "b"): 1, ("x", "A"): 1}
