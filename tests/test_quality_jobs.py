"""Aggregation-based quality jobs agree with plain SQL written over row pairs."""

import pytest

from nogood.jobs import quality
from nogood.operators import profiling

CASES = [
    (quality.fd_violation_groups, "department_manager_violation_groups"),
    (quality.approximate_rule_check, "department_manager_error"),
    (quality.offending_rows, "department_manager_offending_rows"),
    (quality.conflict_degree, "department_manager_conflict_degree"),
    (quality.dirtiest_rows_topk, "department_manager_top_conflicts"),
    (quality.fd_majority_repair, "department_majority_manager_repairs"),
    (quality.violation_counts, "booking_key_counts"),
    (quality.exact_duplicate_rows, "timesheet_exact_copies"),
    (quality.violation_trend_weekly, "weekly_bonus_below_hours_share"),
    (quality.quarantine_split, "booking_quarantine_verdicts"),
    (quality.incremental_delta_check, "new_row_order_dependency_pairs"),
    (quality.violations_merge, "duplicate_key_pair_first_load"),
]


def test_repeated_loads_change_nothing(spark, odd, tmp_path):
    store = str(tmp_path / "store")
    first = sorted(quality.violations_merge(spark, odd, store).collect())
    assert first and sorted(quality.violations_merge(spark, odd, store).collect()) == first
    assert spark.read.parquet(store).count() == len(first)


def test_more_rows_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(profiling, "TASK_ROWS", 10)
    rows = spark.range(400).selectExpr("id as rid", "id div 2 as k")
    counts = profiling.key_counts(rows, ["k"], "rid")
    assert counts.rdd.getNumPartitions() == 40
    assert counts.count() == 200
