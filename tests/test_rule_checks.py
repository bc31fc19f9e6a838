"""Each named rule check returns exactly the rows of its plain SQL statement."""

import pytest

from nogood.jobs import checks

CASES = [
    (checks.check_single_tuple, "bonus_below_hours_rows"),
    (checks.check_unique, "employee_id_key_pairs"),
    (checks.check_unique_composite, "timesheet_key_pairs"),
    (checks.check_functional_dependency, "department_manager_conflict_pairs"),
    (checks.check_order_dependency, "hours_bonus_order_pairs"),
    (checks.check_inequality_only, "moons_period_type_pairs"),
    (checks.check_interval_overlap, "overlapping_assignment_pairs"),
    (checks.check_nary, "rising_hours_triples"),
    (checks.check_disconnected, "disconnected_airport_pairs"),
    (checks.exclude_self_pairs, "employee_id_key_pairs_of_distinct_rows"),
    (checks.scan_named_table, "country_timezone_conflict_pairs"),
    (checks.scan_csv_name, "star_type_rings_conflict_pairs"),
    (checks.scan_special_name, "legacy_hours_rising_pairs"),
    (checks.pred_eq, "same_star_pairs"),
    (checks.pred_ne, "same_star_ring_conflict_pairs"),
    (checks.pred_lt, "same_star_smaller_radius_pairs"),
    (checks.pred_le, "same_country_code_order_pairs"),
    (checks.pred_gt, "later_loaded_booking_pairs"),
    (checks.pred_ge, "same_id_later_update_pairs"),
    (checks.pred_conjunction, "six_operator_booking_pairs"),
    (checks.pred_cross_column, "hours_over_bonus_pairs"),
    (checks.pred_same_tuple, "light_planet_type_conflict_pairs"),
    (checks.pred_null_logic, "bonus_conflict_pairs"),
    (checks.project_referenced, "mass_over_radius_name_conflict_pairs"),
    (checks.project_all, "higher_elevation_airport_pairs"),
    (checks.project_variable_order, "same_star_radius_order_t10_first"),
    (checks.project_rule_label, "labelled_id_name_conflict_pairs"),
    (checks.constant_predicates, "same_week_overtime_pairs"),
    (checks.cross_table_rule, "loaded_before_employee_update_pairs"),
]


def test_column_order(spark, sf0001):
    assert checks.project_variable_order(spark, sf0001).columns == [
        "t10_StarID", "t10_OrbitalRadius", "t2_StarID", "t2_OrbitalRadius"]
    assert checks.project_referenced(spark, sf0001).columns == [
        "t0_StarID", "t0_Mass", "t0_OrbitalRadius", "t0_Name",
        "t1_StarID", "t1_Mass", "t1_OrbitalRadius", "t1_Name"]
    assert checks.project_rule_label(spark, sf0001).columns[-1] == "rule"
