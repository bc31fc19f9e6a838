"""Named rule checks over the staff, timesheet, planet and airport tables.

Each job reads the Parquet tables it needs from ``data_dir`` and returns the
violations of one rule as a lazy DataFrame: one row per assignment of rows
to the rule's tuple variables that satisfies every predicate, with columns
``<variable>_<column>``. The rules are written in the rule language itself,
so each job reads like the data-quality requirement it enforces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nogood.operators.violations import check_rule
from nogood.sources import csv as csv_source
from nogood.sources.tables import Tables, parquet_tables, read_table
from nogood.session import checkpoint_dir, run_dir


def _tables(spark: SparkSession, data_dir: str, *names: str) -> Tables:
    return parquet_tables(spark, data_dir, names)


# --- the four constraint families -------------------------------------------

# A bonus below the hours worked: typically a bonus keyed in thousands.
BONUS_BELOW_HOURS = "¬(t0.timesheets.Bonus<t0.timesheets.Hours)"


def check_single_tuple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level rule: timesheet rows whose bonus is below their hours."""
    return check_rule(spark, BONUS_BELOW_HOURS, _tables(spark, data_dir, "timesheets"))


# Employee numbers are a key.
EMPLOYEE_ID_KEY = "¬(t0.employees.ID==t1.employees.ID)"


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key rule on employees.ID; every row with an ID pairs with itself."""
    return check_rule(spark, EMPLOYEE_ID_KEY, _tables(spark, data_dir, "employees"))


# One booking per employee, project and week.
TIMESHEET_KEY = (
    "¬(t0.timesheets.EmpID==t1.timesheets.EmpID"
    "^t0.timesheets.ProjID==t1.timesheets.ProjID"
    "^t0.timesheets.WeekStart==t1.timesheets.WeekStart)"
)


def check_unique_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite key (EmpID, ProjID, WeekStart) on timesheets, self-pairs included."""
    return check_rule(spark, TIMESHEET_KEY, _tables(spark, data_dir, "timesheets"))


# Department determines Manager.
DEPARTMENT_MANAGER_FD = (
    "¬(t0.employees.Department==t1.employees.Department"
    "^t0.employees.Manager<>t1.employees.Manager)"
)


def check_functional_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of employees in one department with different managers."""
    return check_rule(spark, DEPARTMENT_MANAGER_FD, _tables(spark, data_dir, "employees"))


# Within one employee and project, more hours must not earn a lower bonus.
HOURS_BONUS_ORDER = (
    "¬(t0.timesheets.EmpID==t1.timesheets.EmpID"
    "^t0.timesheets.ProjID==t1.timesheets.ProjID"
    "^t0.timesheets.Hours>t1.timesheets.Hours"
    "^t0.timesheets.Bonus<t1.timesheets.Bonus)"
)


def check_order_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dependency: more hours with a lower bonus, per employee and project."""
    return check_rule(spark, HOURS_BONUS_ORDER, _tables(spark, data_dir, "timesheets"))


# No planet may have at least as many moons, no longer period and another type.
MOONS_PERIOD_TYPE = (
    "¬(t0.exoplanets.ConfirmedMoons>=t1.exoplanets.ConfirmedMoons"
    "^t0.exoplanets.OrbitalPeriod<=t1.exoplanets.OrbitalPeriod"
    "^t0.exoplanets.Type<>t1.exoplanets.Type)"
)


def check_inequality_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """A business rule with no equality: every pair of planets is a candidate."""
    return check_rule(spark, MOONS_PERIOD_TYPE, _tables(spark, data_dir, "exoplanets"))


# One employee's assignments to two projects must not overlap in time.
OVERLAPPING_ASSIGNMENTS = (
    "¬(t0.spans.EmpID==t1.spans.EmpID"
    "^t0.spans.ProjID<t1.spans.ProjID"
    "^t0.spans.first_week<=t1.spans.last_week"
    "^t1.spans.first_week<=t0.spans.last_week)"
)


def assignment_spans(timesheets: DataFrame) -> DataFrame:
    """One row per (EmpID, ProjID) with its first and last booked week.

    A NULL EmpID forms its own group. Partial aggregation runs map-side, so
    a hot project never funnels its raw rows into one task.
    """
    return timesheets.groupBy("EmpID", "ProjID").agg(
        F.min("WeekStart").alias("first_week"), F.max("WeekStart").alias("last_week")
    )


def check_interval_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee, project assignments whose week spans overlap.

    The spans are checkpointed to the session's checkpoint folder: the
    hot-key count, its sample and the self-join then read the small span
    table instead of each aggregating the timesheets again.
    """
    checkpoint_dir(spark)
    spans = assignment_spans(read_table(spark, data_dir, "timesheets")).checkpoint()
    return check_rule(spark, OVERLAPPING_ASSIGNMENTS, Tables(spark, {"spans": spans}))


# Three strictly later weeks of one employee with strictly rising hours.
RISING_HOURS = (
    "¬(t0.timesheets.EmpID==t1.timesheets.EmpID"
    "^t1.timesheets.EmpID==t2.timesheets.EmpID"
    "^t0.timesheets.WeekStart<t1.timesheets.WeekStart"
    "^t1.timesheets.WeekStart<t2.timesheets.WeekStart"
    "^t0.timesheets.Hours<t1.timesheets.Hours"
    "^t1.timesheets.Hours<t2.timesheets.Hours)"
)


def check_nary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-variable rule: a three-way self-join on EmpID."""
    return check_rule(spark, RISING_HOURS, _tables(spark, data_dir, "timesheets"))


# Two unrelated row conditions: their filtered rows form a product.
DISCONNECTED = (
    "¬(t0.airports.Latitude>t0.airports.Longitude"
    "^t1.airports.Elevation<t1.airports.Latitude)"
)


def check_disconnected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pairing of rows that pass two separate row filters."""
    return check_rule(spark, DISCONNECTED, _tables(spark, data_dir, "airports"))


def exclude_self_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employees.ID key rule over pairs of different rows (by rid) only."""
    return check_rule(
        spark, EMPLOYEE_ID_KEY, _tables(spark, data_dir, "employees"), row_id="rid"
    )


# --- scans: how a rule's table name is resolved ------------------------------

COUNTRY_TIMEZONE_FD = (
    "¬(t0.airports.Country==t1.airports.Country"
    "^t0.airports.Timezone<>t1.airports.Timezone)"
)


def scan_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the table the rule names (airports) and check Country -> Timezone."""
    return check_rule(spark, COUNTRY_TIMEZONE_FD, _tables(spark, data_dir, "airports"))


STAR_TYPE_RINGS_CSV = (
    "¬(t0.exoplanets.csv.StarID==t1.exoplanets.csv.StarID"
    "^t0.exoplanets.csv.Type==t1.exoplanets.csv.Type"
    "^t0.exoplanets.csv.Rings<>t1.exoplanets.csv.Rings)"
)


def scan_csv_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rule naming ``exoplanets.csv``, run on the table delivered as headed CSV.

    The table is written as one CSV file with a header and read back with the
    column types the column catalog declares; ``x.csv`` resolves to ``x``.
    """
    planets = read_table(spark, data_dir, "exoplanets")
    catalog = read_table(spark, data_dir, "column_catalog")
    folder = os.path.join(run_dir(spark, "scan_csv_name"), "exoplanets.csv")
    schema = csv_source.declared_schema(catalog, "exoplanets", planets.columns)
    csv_source.write_csv(planets, folder)
    delivered = csv_source.read_csv(spark, folder, schema)
    return check_rule(spark, STAR_TYPE_RINGS_CSV, Tables(spark, {"exoplanets": delivered}))


LEGACY_HOURS_RULE = (
    "¬(t0.legacy-hours.EmpID==t1.legacy-hours.EmpID"
    "^t0.legacy-hours.WeekStart==t1.legacy-hours.WeekStart"
    "^t0.legacy-hours.Hours<t1.legacy-hours.Hours)"
)


def scan_special_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rule on a view registered under the hyphenated name ``legacy-hours``."""
    read_table(spark, data_dir, "timesheets").createOrReplaceTempView("`legacy-hours`")
    return check_rule(spark, LEGACY_HOURS_RULE, Tables(spark))


# --- predicates ----------------------------------------------------------------


def pred_eq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of planets sharing a star (a one-predicate equality rule)."""
    rule = "¬(t0.exoplanets.StarID==t1.exoplanets.StarID)"
    return check_rule(spark, rule, _tables(spark, data_dir, "exoplanets"))


def pred_ne(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planets of one star that disagree on Rings."""
    rule = "¬(t0.exoplanets.StarID==t1.exoplanets.StarID^t0.exoplanets.Rings<>t1.exoplanets.Rings)"
    return check_rule(spark, rule, _tables(spark, data_dir, "exoplanets"))


def pred_lt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of planets of one star, the first with the smaller radius."""
    rule = (
        "¬(t0.exoplanets.StarID==t1.exoplanets.StarID"
        "^t0.exoplanets.OrbitalRadius<t1.exoplanets.OrbitalRadius)"
    )
    return check_rule(spark, rule, _tables(spark, data_dir, "exoplanets"))


def pred_le(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of airports in one country, first code at or before the second."""
    rule = "¬(t0.airports.Country==t1.airports.Country^t0.airports.Code<=t1.airports.Code)"
    return check_rule(spark, rule, _tables(spark, data_dir, "airports"))


def pred_gt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timesheet rows of one employee and project, the first loaded later."""
    rule = (
        "¬(t0.timesheets.EmpID==t1.timesheets.EmpID"
        "^t0.timesheets.ProjID==t1.timesheets.ProjID"
        "^t0.timesheets.LoadedAt>t1.timesheets.LoadedAt)"
    )
    return check_rule(spark, rule, _tables(spark, data_dir, "timesheets"))


def pred_ge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee records with one ID, the first updated at or after the second."""
    rule = "¬(t0.employees.ID==t1.employees.ID^t0.employees.UpdatedAt>=t1.employees.UpdatedAt)"
    return check_rule(spark, rule, _tables(spark, data_dir, "employees"))


def pred_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A six-predicate rule using all six operators, keyed by employee."""
    rule = (
        "¬(t0.timesheets.EmpID==t1.timesheets.EmpID"
        "^t0.timesheets.ProjID<>t1.timesheets.ProjID"
        "^t0.timesheets.Hours>t1.timesheets.Hours"
        "^t0.timesheets.Bonus<t1.timesheets.Bonus"
        "^t0.timesheets.WeekStart<=t1.timesheets.WeekStart"
        "^t0.timesheets.LoadedAt>=t1.timesheets.LoadedAt)"
    )
    return check_rule(spark, rule, _tables(spark, data_dir, "timesheets"))


def pred_cross_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """One employee's row pairs where the first row's hours exceed the second's bonus."""
    rule = "¬(t0.timesheets.EmpID==t1.timesheets.EmpID^t0.timesheets.Hours>t1.timesheets.Bonus)"
    return check_rule(spark, rule, _tables(spark, data_dir, "timesheets"))


def pred_same_tuple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs within a star whose first planet's mass is below its own radius."""
    rule = (
        "¬(t0.exoplanets.Mass<t0.exoplanets.OrbitalRadius"
        "^t0.exoplanets.StarID==t1.exoplanets.StarID"
        "^t0.exoplanets.Type<>t1.exoplanets.Type)"
    )
    return check_rule(spark, rule, _tables(spark, data_dir, "exoplanets"))


def pred_null_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same employee and project, different bonus; NULLs never make a violation."""
    rule = (
        "¬(t0.timesheets.EmpID==t1.timesheets.EmpID"
        "^t0.timesheets.ProjID==t1.timesheets.ProjID"
        "^t0.timesheets.Bonus<>t1.timesheets.Bonus)"
    )
    return check_rule(spark, rule, _tables(spark, data_dir, "timesheets"))


# --- output shapes ---------------------------------------------------------------


def project_referenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default output: every mentioned column for every variable."""
    rule = (
        "¬(t1.exoplanets.StarID==t0.exoplanets.StarID"
        "^t0.exoplanets.Mass>t1.exoplanets.OrbitalRadius"
        "^t0.exoplanets.Name<>t1.exoplanets.Name)"
    )
    return check_rule(spark, rule, _tables(spark, data_dir, "exoplanets"))


def project_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row output: every airports column of both rows."""
    rule = "¬(t0.airports.Country==t1.airports.Country^t0.airports.Elevation>t1.airports.Elevation)"
    return check_rule(spark, rule, _tables(spark, data_dir, "airports"), all_columns=True)


def project_variable_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables t2 and t10 order as text, so t10's columns come first."""
    rule = (
        "¬(t2.exoplanets.StarID==t10.exoplanets.StarID"
        "^t2.exoplanets.OrbitalRadius<t10.exoplanets.OrbitalRadius)"
    )
    return check_rule(spark, rule, _tables(spark, data_dir, "exoplanets"))


def project_rule_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations with a last column naming the rule that produced them."""
    rule = "¬(t0.employees.ID==t1.employees.ID^t0.employees.Name<>t1.employees.Name)"
    return check_rule(spark, rule, _tables(spark, data_dir, "employees"), label=True)


# --- extensions beyond the base language -------------------------------------------


def constant_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One employee booking over 60 hours in two rows of the same week."""
    rule = (
        "¬(t0.timesheets.EmpID==t1.timesheets.EmpID"
        "^t0.timesheets.WeekStart==t1.timesheets.WeekStart"
        "^t0.timesheets.Hours>60^t1.timesheets.Hours>60)"
    )
    return check_rule(spark, rule, _tables(spark, data_dir, "timesheets"), constants=True)


def cross_table_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timesheet rows loaded before their employee record's last update."""
    rule = (
        "¬(t0.timesheets.EmpID==t1.employees.ID"
        "^t0.timesheets.LoadedAt<t1.employees.UpdatedAt)"
    )
    tables = _tables(spark, data_dir, "timesheets", "employees")
    return check_rule(spark, rule, tables, multi_table=True)
