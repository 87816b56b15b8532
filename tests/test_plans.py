"""Plan shape of the SQL-style jobs: no Python in the hot path, no all-pairs joins, one chart scan."""

from cohortlab.plans.cohort import FeaturePipeline


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_feature_plan_stays_in_the_jvm(spark, sf01):
    p = FeaturePipeline.from_dir(spark, sf01)
    for df in (p.cohort, p.labs, p.demo, p.features):
        plan = _plan(df)
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert node not in plan, node


def test_demographics_reads_chart_table_once(spark, sf01):
    plan = _plan(FeaturePipeline.from_dir(spark, sf01).demo)
    assert plan.count("chartevents.parquet") == 1


def test_event_filters_reach_the_scan(spark, sf01):
    plan = _plan(FeaturePipeline.from_dir(spark, sf01).labs)
    assert "EqualTo(itemid,50912)" in plan
    assert "GreaterThan(valuenum,0.0)" in plan and "LessThan(valuenum,30.0)" in plan
