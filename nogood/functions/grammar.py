"""The rule language, as regular expressions and Spark column expressions.

A rule (a denial constraint) reads ``¬( p1 ^ p2 ^ ... )``: no assignment of rows to
the tuple variables may make every predicate true. A predicate compares two
references with one of six operators; a reference is ``tN.table.column`` or
``tN.a.b.column`` (then the table is ``a.b``). Whitespace (U+0000 to U+0020) and
``//`` comments that end in a newline may stand between any two tokens, never
inside a name or an operator.

The language has no recursion, so regular expressions describe it completely.
The same pattern strings serve the JVM (``rlike`` / ``regexp_extract`` over a
column of rule texts) and Python (the ``regex`` module, for one rule on the
driver), so the syntax is defined in exactly one place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace between tokens: every code point from U+0000 to U+0020.
WS = r"[\x00-\x20]"
# A name segment: Unicode letters, ASCII digits, underscore and hyphen.
SEGMENT = r"[\p{L}0-9_-]+"
# A tuple variable: lower-case t and digits, kept as text (t01 differs from t1).
VARIABLE = r"t[0-9]+"
# The six comparison operators, longest first so that <= is not read as <.
OPERATORS = ("==", "<>", "<=", ">=", "<", ">")
OPERATOR = "(" + "|".join(OPERATORS) + ")"

# Outcomes of comparing left against right, as bits: lt = 1, eq = 2, gt = 4.
# Each operator allows a set of outcomes.
OUTCOMES = {"==": 2, "<>": 5, "<": 1, "<=": 3, ">": 4, ">=": 6}
# Each set of outcomes seen from the other side: lt and gt change places.
MIRRORED = (0, 4, 2, 6, 1, 5, 3, 7)

# A comment runs from // through the next newline, and counts as whitespace.
COMMENT = r"//[^\n]*\n"

# A reference: variable, then two or three dot-joined segments.
REFERENCE = (
    rf"({VARIABLE}){WS}*\.{WS}*({SEGMENT}){WS}*\.{WS}*({SEGMENT})"
    rf"(?:{WS}*\.{WS}*({SEGMENT}))?"
)
# The very end of the text. A dollar sign also matches before a final line separator.
END = r"(?![\s\S])"
# One predicate, anchored: reference, operator, reference.
PREDICATE = rf"^{WS}*{REFERENCE}{WS}*{OPERATOR}{WS}*{REFERENCE}{WS}*{END}"
# The whole rule, anchored; group 1 is the predicate list.
RULE = rf"(?s)^{WS}*¬{WS}*\((.*)\){WS}*{END}"

# Group numbers inside PREDICATE.
_LEFT = (1, 2, 3, 4)
_OP = 5
_RIGHT = (6, 7, 8, 9)

PREDICATE_TYPE = (
    "struct<pos:int,"
    "left_variable:string,left_table:string,left_column:string,"
    "op:string,"
    "right_variable:string,right_table:string,right_column:string>"
)


def strip_comments(text: Column) -> Column:
    """Replace every newline-terminated ``//`` comment by one space.

    This runs first because a comment may hold ``^`` or ``)``. A ``//`` without
    a closing newline stays in place and makes the rule fail to parse.
    """
    return F.regexp_replace(text, COMMENT, " ")


def _pieces(text: Column) -> Column:
    body = F.regexp_extract(strip_comments(text), RULE, 1)
    return F.split(body, r"\^", -1)


def parses(text: Column) -> Column:
    """True when the text is a complete rule; False for NULL or malformed text."""
    cleaned = strip_comments(text)
    ok = cleaned.rlike(RULE) & F.forall(_pieces(text), lambda p: p.rlike(PREDICATE))
    return F.coalesce(ok, F.lit(False))


def _side(piece: Column, groups: tuple[int, int, int, int], prefix: str) -> list[Column]:
    var, s1, s2, s3 = (F.regexp_extract(piece, PREDICATE, g) for g in groups)
    three = s3 != F.lit("")
    table = F.when(three, F.concat(s1, F.lit("."), s2)).otherwise(s1)
    column = F.when(three, s3).otherwise(s2)
    return [
        var.alias(f"{prefix}_variable"),
        table.alias(f"{prefix}_table"),
        column.alias(f"{prefix}_column"),
    ]


def predicates(text: Column) -> Column:
    """The rule's predicates as ``array<struct>`` in text order (``pos`` from 0).

    Only meaningful where :func:`parses` is true; callers filter first.
    """
    return F.transform(
        _pieces(text),
        lambda p, i: F.struct(
            i.cast("int").alias("pos"),
            *_side(p, _LEFT, "left"),
            F.regexp_extract(p, PREDICATE, _OP).alias("op"),
            *_side(p, _RIGHT, "right"),
        ),
    )


def predicate_text(p: Column) -> Column:
    """One predicate written canonically: ``t0.table.col==t1.table.col``."""
    return F.concat(
        p["left_variable"], F.lit("."), p["left_table"], F.lit("."), p["left_column"],
        p["op"],
        p["right_variable"], F.lit("."), p["right_table"], F.lit("."), p["right_column"],
    )


def canonical_text(preds: Column) -> Column:
    """The canonical rule text: no comments, no whitespace, predicates in order."""
    return F.concat(
        F.lit("¬("), F.array_join(F.transform(preds, predicate_text), "^"), F.lit(")")
    )


def strip_csv(table: Column) -> Column:
    """Table name with one trailing ``.csv`` removed (``x.csv`` names table ``x``)."""
    return F.regexp_replace(table, r"\.csv$", "")
