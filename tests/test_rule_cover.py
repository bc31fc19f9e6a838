"""Redundant rules equal those found by trying every renaming of variables."""

import random
from itertools import permutations

from nogood.jobs import rule_catalog
from nogood.operators import rule_cover, rule_table
from nogood.plans.rule import Rule, RuleSyntaxError

TRUE_FOR = {"==": "=", "<>": "<>", "<": "<", "<=": "<=", ">": ">", ">=": ">="}


def outcomes(rule, x, y):
    """Outcomes of comparing x with y that the rule's predicates on them allow; None without any."""
    allowed = None
    for p in rule.predicates:
        a, b = ((r.variable, r.column) for r in (p.left, p.right))
        signs = set(TRUE_FOR[p.op])
        if (a, b) != (x, y):
            if (b, a) != (x, y):
                continue
            signs = {{"<": ">", ">": "<"}.get(s, s) for s in signs}
        allowed = signs if allowed is None else allowed & signs
    return allowed if x != y or allowed is None else allowed & {"="}


def covers(general, special):
    names = general.variables
    for chosen in permutations(special.variables, len(names)):
        renamed = dict(zip(names, chosen))

        def follows(p):
            x, y = ((renamed[r.variable], r.column) for r in (p.left, p.right))
            allowed = outcomes(special, x, y)
            return allowed is not None and allowed <= set(TRUE_FOR[p.op])

        if all(follows(p) for p in general.predicates):
            return True
    return False


def by_hand(texts):
    rules = {}
    for rule_id, text in texts:
        try:
            rule = Rule.parse(text)
        except RuleSyntaxError:
            continue
        if rule.is_single_table():
            rules[rule_id] = rule
    tables = {i: r.tables[0].removesuffix(".csv") for i, r in rules.items()}
    return {
        i: any(
            i != j and tables[i] == tables[j] and covers(b, a) and (j < i or not covers(a, b)) for j, b in rules.items()
        )
        for i, a in rules.items()
    }


def found(frame):
    return {r.rule_id: r.redundant for r in frame.collect()}


def test_rules_of_the_catalog(spark, odd, sf001):
    for folder in (odd, sf001):
        texts = [(r.rule_id, r.rule_text) for r in spark.read.parquet(f"{folder}/dc_rules.parquet").collect()]
        assert found(rule_catalog.rules_redundant(spark, folder)) == by_hand(texts)


def test_random_rules(spark):
    rng = random.Random(6)

    def predicate(variables):
        left, right = (f"{rng.choice(variables)}.{rng.choice('abcd')}" for _ in range(2))
        return left.replace(".", ".t.") + rng.choice(list(TRUE_FOR)) + right.replace(".", ".t.")

    texts = [
        (i, "¬(" + "^".join(predicate(["t0", "t1", "t2"][:rng.choice([2, 3])]) for _ in range(rng.randrange(1, 4))) + ")")
        for i in range(150)
    ]
    rules = spark.createDataFrame(texts, "rule_id long, rule_text string")
    expected = by_hand(texts)
    assert 20 < sum(expected.values()) < 140
    assert found(rule_cover.redundant_rules(rule_table.valid_rules(rule_table.parse_rules(rules)))) == expected


def test_no_rules(spark):
    rules = spark.createDataFrame([(1, None)], "rule_id long, rule_text string")
    assert found(rule_cover.redundant_rules(rule_table.valid_rules(rule_table.parse_rules(rules)))) == {}
