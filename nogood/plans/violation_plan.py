"""From a rule to one DataFrame of violations.

The plan is declarative; Catalyst picks the physical joins:

1. Each tuple variable gets its own projection of its table: only the columns
   the rule mentions (or every column, on request), renamed
   ``<variable>_<column>``. Renaming up front keeps the self-join unambiguous.
2. Predicates over one variable become filters on that projection, so they
   and the inferred ``IS NOT NULL`` filters reach the Parquet scan.
3. Variables are joined one at a time. A variable linked to the joined set by
   ``==`` predicates joins on them as equi-join keys (hash or sort-merge,
   chosen by Spark); hot keys are first split across tasks
   (:mod:`nogood.plans.skew`). A variable with no such link joins on its
   remaining predicates as a theta join, or as a product of filtered scans
   when nothing links it at all. A theta join broadcasts the new side when
   a count shows it small, and otherwise joins blocks of rows whose
   value ranges may match (:mod:`nogood.plans.zones`), so pairs that cannot
   match never meet.
4. Every other predicate becomes a filter as soon as its variables are bound.

Comparison is plain SQL comparison, so a NULL operand never makes a
violation, strings compare by code point, NaN equals NaN and exceeds every
number, and -0.0 equals 0.0. Rows pair with themselves and with their copies,
and both orders of a pair are kept: the result is a bag with one row per
satisfying assignment.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nogood.plans import skew, zones
from nogood.plans.rule import Const, Predicate, Ref, Rule, RuleValidationError

# Rule operators and their Spark SQL spelling. Predicates are built as SQL
# expression text: one call per clause keeps plan building cheap for rules
# with hundreds of predicates.
SQL_OPERATORS = {"==": "=", "<>": "<>", "<": "<", "<=": "<=", ">": ">", ">=": ">="}


#: Column name of a value derived from each row.
DERIVED = "derived"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def out_name(variable: str, column: str) -> str:
    return f"{variable}_{column}"


def side_sql(side) -> str:
    if isinstance(side, Const):
        if isinstance(side.value, str):
            return "'" + side.value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        return repr(side.value)
    return _q(out_name(side.variable, side.column))


def predicate_sql(p: Predicate) -> str:
    return f"({side_sql(p.left)} {SQL_OPERATORS[p.op]} {side_sql(p.right)})"


def predicate_column(p: Predicate) -> Column:
    return F.expr(predicate_sql(p))


def _is_join_equality(p: Predicate) -> bool:
    return (
        p.op == "=="
        and isinstance(p.left, Ref)
        and isinstance(p.right, Ref)
        and p.left.variable != p.right.variable
    )


def _conjunction(parts: list[str]) -> str | None:
    return " AND ".join(parts) if parts else None


def output_columns(rule: Rule, frames: dict[str, DataFrame], all_columns: bool,
                   row_id: str | None) -> dict[str, list[str]]:
    """Per variable, the source columns that appear in the result, in order."""
    cols: dict[str, list[str]] = {}
    single = rule.is_single_table()
    for v in rule.variables:
        if all_columns:
            chosen = list(frames[v].columns)
        else:
            chosen = rule.mentioned_columns(None if single else rule.table_of(v))
        if row_id is not None:
            chosen = [row_id] + [c for c in chosen if c != row_id]
        cols[v] = chosen
    return cols


def build(
    rule: Rule,
    resolve: Callable[[str], DataFrame],
    *,
    all_columns: bool = False,
    label: bool = False,
    row_id: str | None = None,
    multi_table: bool = False,
    skew_options: skew.SkewOptions | None = None,
    hot_key_cache: dict | None = None,
    bind: dict[str, DataFrame] | None = None,
    derived: Column | None = None,
) -> DataFrame:
    """The violations of ``rule`` as a lazy DataFrame.

    ``bind`` maps variables to DataFrames of their own (rows of one table
    split in parts, say), overriding the table the rule names.

    ``derived`` is worked out once per row of a table, before any join, and
    returned as ``<variable>_derived`` in place of the row's columns.

    ``hot_key_cache`` lets several plans over the same tables share one hot-key
    count per table and key (see :mod:`nogood.plans.skew`).

    ``row_id`` names a column that identifies a row; when given, assignments
    that bind two variables to rows with the same identifier are excluded
    (so a row never pairs with itself or its copies), and the identifier is
    carried first in each variable's output columns.
    """
    if not rule.predicates:
        raise RuleValidationError("a rule needs at least one predicate")
    if not multi_table and not rule.is_single_table():
        raise RuleValidationError(f"rule names several tables: {rule.tables}")
    opts = skew_options or skew.SkewOptions()
    variables = rule.variables
    bind = bind or {}
    frames = {v: bind[v] if v in bind else resolve(rule.table_of(v)) for v in variables}

    # Columns must exist with exactly the case written in the rule.
    for p in rule.predicates:
        for r in p.refs():
            if r.column not in frames[r.variable].columns:
                raise RuleValidationError(f"no column {r.column!r} in table {r.table!r}")
    if row_id is not None:
        for v in variables:
            if row_id not in frames[v].columns:
                raise RuleValidationError(f"no column {row_id!r} in {rule.table_of(v)!r}")

    outputs = output_columns(rule, frames, all_columns, row_id)
    if derived is not None:
        outputs = {v: [] if row_id is None else [row_id] for v in variables}
    needed: dict[str, dict[str, None]] = {v: dict.fromkeys(outputs[v]) for v in variables}
    for p in rule.predicates:
        for r in p.refs():
            needed[r.variable].setdefault(r.column, None)

    steps = join_order(rule)
    cache = hot_key_cache if hot_key_cache is not None else {}
    split = any(_hot_keys(frames[s.variable], _probe_keys(s.variable, s.equalities)[2], opts, cache) is not None
                for s in steps if s.equalities)

    sides: dict[str, DataFrame] = {}
    pending = list(rule.predicates)
    for v in variables:
        chosen = [f"{_q(c)} AS {_q(out_name(v, c))}" for c in needed[v]]
        if split and _has_file_rows(frames[v]):
            chosen.append(f"xxhash64(_metadata.file_path, _metadata.row_index) AS {_q(_ROW + v)}")
        if derived is None:
            side = frames[v].selectExpr(*chosen)
        else:
            side = frames[v].select(*[F.expr(c) for c in chosen], derived.alias(out_name(v, DERIVED)))
        own = [p for p in pending if p.variables() <= {v}]
        cond = _conjunction([predicate_sql(p) for p in own])
        if cond is not None:
            side = side.where(cond)
        pending = [p for p in pending if p not in own]
        sides[v] = side

    def distinct_rows(v: str, bound: set[str]) -> list[Column]:
        if row_id is None:
            return []
        return [f"({_q(out_name(u, row_id))} <> {_q(out_name(v, row_id))})" for u in sorted(bound)]

    plan = sides[steps[0].variable]
    bound = {steps[0].variable}
    for step in steps[1:]:
        nxt, eqs, others = step.variable, step.equalities, step.others
        residual = _conjunction([predicate_sql(p) for p in others] + distinct_rows(nxt, bound))
        if eqs:
            plan = _equi_join(plan, sides[nxt], frames[nxt], nxt, eqs, residual, opts, cache)
        elif residual is not None:
            plan = _theta_join(plan, sides[nxt], nxt, others, residual, opts)
        else:
            plan = _product(plan, sides[nxt], opts)
        bound.add(nxt)

    if derived is not None:
        outputs = {v: [*outputs[v], DERIVED] for v in variables}
    selected = [_q(out_name(v, c)) for v in variables for c in outputs[v]]
    as_is = len(variables) == 1 and not split and list(needed[variables[0]]) == outputs[variables[0]]
    result = plan if as_is else plan.selectExpr(*selected)
    if label:
        result = result.withColumn("rule", F.lit(rule.label()))
    return result


@dataclass(frozen=True)
class JoinStep:
    """One variable joined to those bound before it: on ``equalities``
    (empty for the first variable and for theta joins), with ``others`` as
    residual predicates."""

    variable: str
    equalities: list[Predicate]
    others: list[Predicate]


def join_order(rule: Rule) -> list[JoinStep]:
    """The order in which :func:`build` joins the rule's variables.

    It starts from a variable linked by an equality and then always takes
    the variable with the most equalities to those already bound, so an
    equi-join is preferred over a theta join and a theta join over a
    product. The order depends on the rule alone, not on the data.
    """
    variables = rule.variables
    pending = [p for p in rule.predicates if len(p.variables()) > 1]
    linked = {v for p in pending if _is_join_equality(p) for v in p.variables()}
    start = next((v for v in variables if v in linked), variables[0])
    steps = [JoinStep(start, [], [])]
    bound = {start}
    while len(bound) < len(variables):
        def links(v: str) -> int:
            return sum(
                1 for p in pending
                if _is_join_equality(p) and v in p.variables() and (p.variables() - {v}) <= bound
            )
        rest = [v for v in variables if v not in bound]
        nxt = max(rest, key=lambda v: (links(v), -rest.index(v)))
        scope = bound | {nxt}
        usable = [p for p in pending if p.variables() <= scope]
        eqs = [p for p in usable if _is_join_equality(p) and nxt in p.variables()]
        steps.append(JoinStep(nxt, eqs, [p for p in usable if p not in eqs]))
        pending = [p for p in pending if p not in usable]
        bound = scope
    return steps


def _probe_keys(variable: str, eqs: list[Predicate]) -> tuple[list[str], list[str], list[str], list[str]]:
    """Bound-side key, new-side key and source column names of an equi-join,
    and the equalities left over as conditions.

    An equality that repeats a key column of either side (``t0.a==t1.a ^
    t0.a==t1.b``) is not a key of its own: it becomes a condition, so each
    side's key columns stay distinct.
    """
    left_keys, right_keys, source_keys, repeated = [], [], [], []
    for p in eqs:
        mine, other = (p.right, p.left) if p.right.variable == variable else (p.left, p.right)
        lk, rk = out_name(other.variable, other.column), out_name(mine.variable, mine.column)
        if lk in left_keys or rk in right_keys:
            repeated.append(f"({_q(lk)} = {_q(rk)})")
            continue
        left_keys.append(lk)
        right_keys.append(rk)
        source_keys.append(mine.column)
    return left_keys, right_keys, source_keys, repeated


def prefetch_hot_keys(
    rules: list[Rule],
    resolve: Callable[[str], DataFrame],
    cache: dict,
    skew_options: skew.SkewOptions | None = None,
) -> None:
    """Find the hot keys of every equi-join of ``rules`` up front, one job
    per table, and keep them in ``cache`` for :func:`build`.

    Many rules of a catalog join the same table on different keys; counted
    one key at a time, each key would cost a scan of the table. Here all key
    sets of a table are counted in one sampled grouping-sets aggregation.
    """
    opts = skew_options or skew.SkewOptions()
    wanted: dict[int, tuple[DataFrame, list[tuple[str, ...]]]] = {}
    for rule in rules:
        for step in join_order(rule):
            if not step.equalities:
                continue
            source = resolve(rule.table_of(step.variable))
            keys = tuple(_probe_keys(step.variable, step.equalities)[2])
            if (id(source), keys) in cache:
                continue
            entry = wanted.setdefault(id(source), (source, []))
            if keys not in entry[1]:
                entry[1].append(keys)
    for source, key_sets in wanted.values():
        if not _may_have_hot_keys(source, opts, cache):
            found = [None] * len(key_sets)
        else:
            found = skew.hot_keys_many(source, [list(k) for k in key_sets], opts)
        for keys, hot in zip(key_sets, found):
            cache[(id(source), keys)] = hot


def _may_have_hot_keys(source: DataFrame, opts: skew.SkewOptions, cache: dict) -> bool:
    """False when the table is too small for any key to reach the threshold."""
    if not opts.enabled:
        return False
    memo = ("rows", id(source))
    if memo not in cache:
        cache[memo] = source.count()
    return cache[memo] > opts.hot_key_rows / 2


#: Names the column that tells a variable's rows apart where hot keys are split.
_ROW = "__nogood_row_"
_MIRRORED = {"<": ">", ">": "<", "<=": ">=", ">=": "<="}
_ORDERING = tuple(_MIRRORED)


def spread_streamed(plan: DataFrame, side_rows: int, opts: skew.SkewOptions | None = None,
                    plan_rows: int | None = None) -> DataFrame:
    """Deal the streamed side of a nested-loop join over enough tasks.

    Each streamed row is compared with every broadcast row, so a task's work
    is its row count times ``side_rows``, not its size in bytes: a small
    table can hold hours of comparisons in one file split. The streamed side
    is counted and dealt round-robin into tasks of about
    ``theta_pairs_per_task`` comparisons, and at least two per core; past
    ``theta_max_tasks`` tasks grow instead, so the scheduler is not flooded.
    ``plan_rows`` is the streamed row count when the caller knows it.
    """
    opts = opts or skew.SkewOptions()
    pairs = (plan.count() if plan_rows is None else plan_rows) * side_rows
    if pairs < opts.theta_spread_pairs:
        return plan
    try:
        cores = plan.sparkSession.sparkContext.defaultParallelism
    except Exception:
        cores = int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(math.ceil(pairs / opts.theta_pairs_per_task), 2 * cores)
    return plan.repartition(min(tasks, max(opts.theta_max_tasks, 2 * cores)))


def _product(plan: DataFrame, side: DataFrame, opts: skew.SkewOptions) -> DataFrame:
    side_rows = side.count()
    if side_rows <= opts.theta_broadcast_rows:
        return spread_streamed(plan, side_rows, opts).crossJoin(F.broadcast(side))
    return plan.crossJoin(side)


def _theta_join(plan: DataFrame, side: DataFrame, variable: str, predicates: list[Predicate],
                residual: str, opts: skew.SkewOptions) -> DataFrame:
    cond = F.expr(residual)
    side_rows = side.count()
    if side_rows <= opts.theta_broadcast_rows:
        # Counted just now, so the broadcast side has a proven size bound.
        return spread_streamed(plan, side_rows, opts).join(F.broadcast(side), cond, "inner")
    comparisons = []
    for p in predicates:
        if p.op not in _ORDERING or not (isinstance(p.left, Ref) and isinstance(p.right, Ref)):
            continue
        mine, other, op = p.right, p.left, p.op
        if p.left.variable == variable:
            mine, other, op = p.left, p.right, _MIRRORED[p.op]
        if other.variable != variable:
            comparisons.append((out_name(other.variable, other.column), op, out_name(mine.variable, mine.column)))
    if comparisons:
        return zones.zone_join(plan, side, comparisons, cond, plan.count(), side_rows)
    return plan.join(side, cond, "inner")


def _has_file_rows(frame: DataFrame) -> bool:
    """Whether rows of ``frame`` know their file and their place in it."""
    try:
        frame.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return False
    return True


def _hot_keys(source: DataFrame, keys: list[str], opts: skew.SkewOptions, cache: dict) -> DataFrame | None:
    """Hot keys of the whole source table, which bound those of a filtered side.

    One count per table and key serves every rule that joins on it.
    """
    memo = (id(source), tuple(keys))
    if memo not in cache:
        cache[memo] = skew.hot_keys(source, keys, opts)
    return cache[memo]


def _equi_join(plan: DataFrame, side: DataFrame, source: DataFrame, variable: str,
               eqs: list[Predicate], residual: str | None, opts: skew.SkewOptions,
               cache: dict) -> DataFrame:
    left_keys, right_keys, source_keys, repeated = _probe_keys(variable, eqs)
    residual = _conjunction(repeated + ([residual] if residual is not None else []))
    hot = _hot_keys(source, source_keys, opts, cache)
    if hot is not None:
        extra = F.expr(residual) if residual is not None else None
        return skew.split_join(plan, side, left_keys, right_keys, extra, hot)
    cond = _conjunction(
        [f"({_q(lk)} = {_q(rk)})" for lk, rk in zip(left_keys, right_keys)]
        + ([residual] if residual is not None else [])
    )
    return plan.join(side, F.expr(cond), "inner")
