"""Random rules over a small table agree with a brute-force loop over assignments."""

from collections import Counter
from itertools import product

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nogood.operators.violations import violations
from nogood.plans.rule import Predicate, Ref, Rule
from nogood.plans.skew import SkewOptions

# Made-up rows with NULLs, ties, repeated rows, NaN and negative zero.
ROWS = [
    (1, 1, "x", 1.0), (2, 1, "y", 2.0), (3, 2, "x", None), (None, 2, "x", 0.0),
    (3, None, "y", -0.0), (1, 1, "x", 1.0), (2, 3, None, float("nan")), (4, 3, "z", 2.0),
]
COLUMNS = ["a", "b", "s", "d"]
OPS = ["==", "<>", "<", "<=", ">", ">="]
COMPARE = {
    "==": lambda u, v: u == v, "<>": lambda u, v: u != v, "<": lambda u, v: u < v,
    "<=": lambda u, v: u <= v, ">": lambda u, v: u > v, ">=": lambda u, v: u >= v,
}
FAMILY = {"a": "n", "b": "n", "d": "n", "s": "s"}


def _key(v):
    """Spark's ordering of doubles: -0.0 equals 0.0, NaN equals NaN and is largest."""
    if isinstance(v, float):
        if v != v:
            return (1, 0.0)
        return (0, v + 0.0)
    return (0, v)


def _holds(op, u, v):
    if u is None or v is None:
        return False
    return COMPARE[op](_key(u), _key(v))


@st.composite
def rules(draw):
    n_vars = draw(st.integers(1, 3))
    variables = [f"t{i}" for i in draw(st.permutations([0, 1, 2, 10]))[:n_vars]]
    preds = []
    for _ in range(draw(st.integers(1, 4))):
        lv, rv = draw(st.sampled_from(variables)), draw(st.sampled_from(variables))
        lc = draw(st.sampled_from(COLUMNS))
        rc = draw(st.sampled_from([c for c in COLUMNS if FAMILY[c] == FAMILY[lc]]))
        preds.append(Predicate(Ref(lv, "r", lc), draw(st.sampled_from(OPS)), Ref(rv, "r", rc)))
    return Rule(tuple(preds))


def brute_force(rule):
    variables = rule.variables
    cols = rule.mentioned_columns()
    index = {c: COLUMNS.index(c) for c in COLUMNS}
    out = Counter()
    for rows in product(ROWS, repeat=len(variables)):
        bound = dict(zip(variables, rows))
        if all(_holds(p.op, bound[p.left.variable][index[p.left.column]],
                      bound[p.right.variable][index[p.right.column]]) for p in rule.predicates):
            out[tuple(_key(bound[v][index[c]]) if bound[v][index[c]] is not None else None
                      for v in variables for c in cols)] += 1
    return out


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rule=rules(), split=st.booleans())
def test_random_rule(spark, rule, split):
    df = spark.createDataFrame(ROWS, "a int, b int, s string, d double")
    opts = SkewOptions(hot_key_rows=2, max_split=3, sample_hits=100) if split else SkewOptions(enabled=False)
    got = Counter(
        tuple(_key(x) if x is not None else None for x in r)
        for r in violations(df, rule, skew_options=opts).collect()
    )
    assert got == brute_force(rule)
