"""Curves of large groups of scored rows."""

import re

import pytest

from tablelearn.plans import scores


@pytest.mark.parametrize("job", [scores.roc_curve_points, scores.pr_curve_points, scores.auc_by_model])
def test_rows_of_a_task_or_curve_are_not_sorted_in_one_place(spark, sf0001, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [re.findall(r"(\w+)#", keys) for keys in re.findall(r"SortMergeJoin(?:\(\w+=\w+\))? \[([^]]*)\]", plan)]
    assert joins and all("_b" in keys for keys in joins)
