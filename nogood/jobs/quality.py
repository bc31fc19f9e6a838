"""Data-quality jobs built on the rules: statistics, repairs, splits, increments.

The staff rule is "Department determines Manager"; the booking rules are the
row rule "bonus not below hours" and the key rule on (EmpID, ProjID,
WeekStart). These jobs answer the questions a data team asks once such
rules are known to be broken: where, how badly, which rows, and what to do.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nogood.operators import answer_ranges, clusters, incremental, profiling, publishing, quarantine
from nogood.plans import violation_plan
from nogood.plans.rule import Rule
from nogood.session import run_dir
from nogood.sources.tables import read_table

FD_LHS, FD_RHS = "Department", "Manager"
BOOKING_KEY = ["EmpID", "ProjID", "WeekStart"]
FD_CANDIDATES = ["ID", "Name", "Department", "Manager", "Grade", "Salary", "UpdatedAt"]


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def _timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timesheets")


def bonus_below_hours():
    """The row rule's violation test; NULL on either side is no violation."""
    return F.coalesce(F.col("Bonus") < F.col("Hours"), F.lit(False))


# --------------------------------------------------------- Department -> Manager


def fd_violation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments with two or more managers: size, managers, violating pairs."""
    groups = profiling.fd_violation_groups(_employees(spark, data_dir), [FD_LHS], FD_RHS)
    return groups.select(FD_LHS, "rows", F.col("values").alias("managers"), "violating_pairs")


def approximate_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does Department -> Manager hold within error 0.01 (pairs of distinct rows)?"""
    err = profiling.fd_error(_employees(spark, data_dir), [FD_LHS], FD_RHS)
    return err.withColumn("holds", F.col("error") <= F.lit(0.01))


def offending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows in at least one Department -> Manager violation, unchanged."""
    return profiling.offending_rows(_employees(spark, data_dir), FD_LHS, FD_RHS)


def conflict_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee row id, how many other row ids it conflicts with."""
    return profiling.conflict_degree(_employees(spark, data_dir), "rid", FD_LHS, FD_RHS)


def dirtiest_rows_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 employee row ids with the most conflicts."""
    degrees = profiling.conflict_degree(_employees(spark, data_dir), "rid", FD_LHS, FD_RHS)
    return profiling.top_conflicts(degrees, "rid", 100)


def fd_majority_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """For rows that disagree with their department's majority manager, suggest it."""
    repair = profiling.majority_repair(_employees(spark, data_dir), "rid", FD_LHS, FD_RHS)
    return repair.withColumnRenamed(f"suggested_{FD_RHS}", "suggested_manager")


def discover_exact_fds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-column functional dependencies that hold exactly on employees."""
    return profiling.exact_dependencies(_employees(spark, data_dir), FD_CANDIDATES)


def discover_approximate_fds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every single-column dependency on employees scored by its g3 error."""
    return profiling.approximate_dependencies(_employees(spark, data_dir), FD_CANDIDATES)


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee records chained by a shared ID or a shared name and department."""
    return clusters.clusters(_employees(spark, data_dir), "rid", [["ID"], ["Name", "Department"]])


def department_payroll_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff and payroll per department, as ranges that hold whichever of the
    records that share an employee number is the right one."""
    ranges = answer_ranges.ranges_by_group(_employees(spark, data_dir), "rid", "ID", "Department", "Salary")
    return ranges.toDF("Department", "staff_low", "staff_high", "payroll_low", "payroll_high")


# ----------------------------------------------------------------- bookings


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeated booking key: rows and distinct row ids sharing it."""
    return profiling.key_counts(_timesheets(spark, data_dir), BOOKING_KEY, "rid")


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timesheet rows delivered more than once with every column equal."""
    return profiling.exact_copies(_timesheets(spark, data_dir), "rid")


def violation_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of timesheet rows whose bonus is below their hours."""
    ts = _timesheets(spark, data_dir)
    return profiling.weekly_share(ts, "WeekStart", bonus_below_hours())


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split timesheets into clean and quarantined rows (row rule, key rule)."""
    out = run_dir(spark, "quarantine_split")
    return quarantine.split(
        _timesheets(spark, data_dir), "rid", bonus_below_hours(), BOOKING_KEY, out
    )


MOST_BAD_PERCENT = 1


def timesheets_weekly_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's delivery of timesheets, published if at most 1% of its rows
    are bad and held back otherwise; both are written as tables."""
    return publishing.publish(
        _timesheets(spark, data_dir), "rid", "LoadedAt", BOOKING_KEY, bonus_below_hours(), MOST_BAD_PERCENT,
        run_dir(spark, "timesheets_weekly_publish"),
    )


HOURS_BONUS_ORDER = (
    "¬(t0.timesheets.EmpID==t1.timesheets.EmpID"
    "^t0.timesheets.ProjID==t1.timesheets.ProjID"
    "^t0.timesheets.Hours>t1.timesheets.Hours"
    "^t0.timesheets.Bonus<t1.timesheets.Bonus)"
)
NEW_ROWS_FROM = "TIMESTAMP_NTZ '2024-07-01 00:00:00'"


def incremental_delta_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-dependency violations involving at least one row loaded on or
    after 2024-07-01, without rechecking old pairs."""
    ts = _timesheets(spark, data_dir)
    is_new = F.col("LoadedAt") >= F.expr(NEW_ROWS_FROM)
    return incremental.delta_violations(Rule.parse(HOURS_BONUS_ORDER), ts.where(~is_new), ts.where(is_new))


DUPLICATE_KEY_PAIRS = (
    "¬(t0.timesheets.EmpID==t1.timesheets.EmpID"
    "^t0.timesheets.ProjID==t1.timesheets.ProjID"
    "^t0.timesheets.WeekStart==t1.timesheets.WeekStart"
    "^t0.timesheets.rid<t1.timesheets.rid)"
)
FIRST_LOAD_BEFORE = "TIMESTAMP_NTZ '2024-01-01 00:00:00'"


def duplicate_key_pairs(rows: DataFrame) -> DataFrame:
    """``left_rid < right_rid`` pairs of distinct row ids sharing a booking key."""
    distinct = rows.dropDuplicates(["rid"])
    pairs = violation_plan.build(Rule.parse(DUPLICATE_KEY_PAIRS), lambda _t: distinct)
    return pairs.select(F.col("t0_rid").alias("left_rid"), F.col("t1_rid").alias("right_rid"))


def violations_merge(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Keep a keyed store of duplicate-key pairs across two loads, with the
    load in which each pair first appeared.

    ``store`` is the folder of a lasting store; without it a new one is made.
    """
    ts = _timesheets(spark, data_dir)
    store = store or run_dir(spark, "violations_merge")
    loads = [ts.where(F.col("LoadedAt") < F.expr(FIRST_LOAD_BEFORE)), ts]
    for i, rows in enumerate(loads, start=1):
        merged = incremental.upsert_first_seen(store, duplicate_key_pairs(rows), ["left_rid", "right_rid"], i)
    return merged
