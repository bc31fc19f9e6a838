"""Rules as plain Python values, for building one query plan per rule.

A :class:`Rule` is an ordered list of :class:`Predicate` records. It is built
either from text (one rule on the driver) or from the predicate records that
:func:`nogood.operators.rule_table.parse_rules` produces for a whole table of
rules. Both paths use the patterns in :mod:`nogood.functions.grammar`.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Union

import regex

from nogood.functions import grammar

_RULE = regex.compile(grammar.RULE)
_PREDICATE = regex.compile(grammar.PREDICATE)
_COMMENT = regex.compile(grammar.COMMENT)

# Opt-in literal constants on either side of a predicate: a number or a
# single-quoted string. The base language has none.
_CONSTANT = r"(-?[0-9]+(?:\.[0-9]+)?|'[^']*')"
_SIDE = rf"(?:{grammar.REFERENCE}|{_CONSTANT})"
_PREDICATE_WITH_CONSTANTS = regex.compile(
    rf"^{grammar.WS}*{_SIDE}{grammar.WS}*{grammar.OPERATOR}{grammar.WS}*{_SIDE}{grammar.WS}*$"
)


class RuleSyntaxError(ValueError):
    """The text is not a rule of the language."""


class RuleValidationError(ValueError):
    """The rule parses but cannot run (several tables, unknown column, ...)."""


@dataclass(frozen=True)
class Ref:
    """A column of the row bound to a tuple variable."""

    variable: str
    table: str
    column: str

    def text(self, with_table: bool = True) -> str:
        if with_table:
            return f"{self.variable}.{self.table}.{self.column}"
        return f"{self.variable}.{self.column}"


@dataclass(frozen=True)
class Const:
    """A literal value; only rules parsed with ``constants=True`` hold these."""

    value: Union[int, float, str]

    def text(self, with_table: bool = True) -> str:
        if isinstance(self.value, str):
            return "'" + self.value + "'"
        return str(self.value)


Side = Union[Ref, Const]


@dataclass(frozen=True)
class Predicate:
    left: Side
    op: str
    right: Side

    def refs(self) -> list[Ref]:
        return [s for s in (self.left, self.right) if isinstance(s, Ref)]

    def variables(self) -> set[str]:
        return {r.variable for r in self.refs()}

    def text(self, with_table: bool = True, spaced: bool = False) -> str:
        sep = " " if spaced else ""
        return f"{self.left.text(with_table)}{sep}{self.op}{sep}{self.right.text(with_table)}"


#: Both references of a comparison, ``(variable, column)``, the smaller first, and the outcomes allowed.
Terms = dict[tuple[tuple[str, str], tuple[str, str]], int]


def _ref(var: str, s1: str, s2: str, s3: str | None) -> Ref:
    if s3:
        return Ref(var, f"{s1}.{s2}", s3)
    return Ref(var, s1, s2)


def _constant(token: str) -> Const:
    if token.startswith("'"):
        return Const(token[1:-1])
    if "." in token:
        return Const(float(token))
    return Const(int(token))


@dataclass(frozen=True)
class Rule:
    """A denial constraint: no assignment of rows may satisfy every predicate."""

    predicates: tuple[Predicate, ...]
    text_source: str | None = None

    # ----------------------------------------------------------------- building
    @classmethod
    def parse(cls, text: str, *, constants: bool = False) -> "Rule":
        """Parse one rule. Raises :class:`RuleSyntaxError` on malformed text."""
        if text is None:
            raise RuleSyntaxError("rule text is NULL")
        cleaned = _COMMENT.sub(" ", text)
        m = _RULE.match(cleaned)
        if not m:
            raise RuleSyntaxError(f"not a rule: {text!r}")
        preds = []
        for piece in m.group(1).split("^"):
            pm = _PREDICATE.match(piece)
            if pm:
                g = pm.groups()
                preds.append(Predicate(_ref(*g[0:4]), g[4], _ref(*g[5:9])))
                continue
            cm = _PREDICATE_WITH_CONSTANTS.match(piece) if constants else None
            if not cm:
                raise RuleSyntaxError(f"bad predicate {piece!r} in {text!r}")
            g = cm.groups()
            left = _ref(*g[0:4]) if g[0] else _constant(g[4])
            right = _ref(*g[6:10]) if g[6] else _constant(g[10])
            preds.append(Predicate(left, g[5], right))
        return cls(tuple(preds), text)

    @classmethod
    def from_records(cls, records: Iterable[dict]) -> "Rule":
        """Build from predicate records (``pos``, ``left_variable``, ...)."""
        rows = sorted(records, key=lambda r: r["pos"])
        return cls(
            tuple(
                Predicate(
                    Ref(r["left_variable"], r["left_table"], r["left_column"]),
                    r["op"],
                    Ref(r["right_variable"], r["right_table"], r["right_column"]),
                )
                for r in rows
            )
        )

    # --------------------------------------------------------------- inspection
    @property
    def variables(self) -> list[str]:
        """Distinct variables, ordered as strings (``t10`` before ``t2``)."""
        return sorted({v for p in self.predicates for v in p.variables()})

    @property
    def tables(self) -> list[str]:
        """Distinct table names as written, in first-mention order."""
        seen: dict[str, None] = {}
        for p in self.predicates:
            for r in p.refs():
                seen.setdefault(r.table, None)
        return list(seen)

    def table_of(self, variable: str) -> str:
        for p in self.predicates:
            for r in p.refs():
                if r.variable == variable:
                    return r.table
        raise KeyError(variable)

    def mentioned_columns(self, table: str | None = None) -> list[str]:
        """Distinct columns in first-mention order, left side before right."""
        seen: dict[str, None] = {}
        for p in self.predicates:
            for r in p.refs():
                if table is None or r.table == table:
                    seen.setdefault(r.column, None)
        return list(seen)

    def is_single_table(self) -> bool:
        return len(self.tables) == 1

    def merged_terms(self) -> Terms | None:
        """What the predicates on the same references allow together.

        None if that is nothing: such a rule is never violated. Only for
        rules without constants.
        """
        terms: Terms = {}
        for p in self.predicates:
            a, b = ((r.variable, r.column) for r in (p.left, p.right))
            outcomes = grammar.OUTCOMES[p.op]
            if a > b:
                a, b, outcomes = b, a, grammar.MIRRORED[outcomes]
            terms[a, b] = terms.get((a, b), 7) & outcomes
            if a == b:
                terms[a, b] &= grammar.OUTCOMES["=="]
        return None if 0 in terms.values() else terms

    def narrowed(self) -> "Rule":
        """The same rule, with fewer comparisons across rows.

        Where two rows are equal in a column, either one's value may stand in a
        comparison: ``t0.A==t1.A ^ t0.B<t1.A`` asks for ``t0.B<t0.A``, which
        one row answers by itself.
        """
        equal = {
            (r.variable, r.column, other.variable)
            for p in self.predicates if p.op == "==" and len(p.refs()) == 2 and p.left.column == p.right.column
            for r, other in ((p.left, p.right), (p.right, p.left))
        }

        def within_a_row(p: Predicate) -> Predicate:
            if len(p.variables()) == 2 and p.left.column != p.right.column:
                a, b = p.left, p.right
                if (b.variable, b.column, a.variable) in equal:
                    return Predicate(a, p.op, Ref(a.variable, a.table, b.column))
                if (a.variable, a.column, b.variable) in equal:
                    return Predicate(Ref(b.variable, b.table, a.column), p.op, b)
            return p

        return Rule(tuple(within_a_row(p) for p in self.predicates), self.text_source)

    def label(self) -> str:
        """Rule text without table names, spaced: ``¬(t0.A == t1.A ^ t0.B <> t1.B)``."""
        body = " ^ ".join(p.text(with_table=False, spaced=True) for p in self.predicates)
        return f"¬({body})"

    def canonical(self) -> str:
        """Rule text with no comments and no whitespace."""
        return "¬(" + "^".join(p.text() for p in self.predicates) + ")"
