"""Plan shape: keyed rules join on keys, filters reach the scan, no Python UDFs."""

from nogood.jobs import checks


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_rule_has_no_product(spark, sf001):
    for job in (checks.check_order_dependency, checks.check_functional_dependency, checks.check_nary,
                checks.pred_conjunction, checks.check_unique_composite):
        plan = _plan(job(spark, sf001))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, job.__name__
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_row_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(checks.check_single_tuple(spark, sf001))
    assert "PushedFilters: [IsNotNull(Bonus), IsNotNull(Hours)]" in plan
    assert "ReadSchema: struct<Hours:int,Bonus:int>" in plan
    plan = _plan(checks.pred_same_tuple(spark, sf001))
    assert "IsNotNull(Mass)" in plan and "IsNotNull(StarID)" in plan
