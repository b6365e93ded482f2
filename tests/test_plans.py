"""Plan shape: batch moderation stays on the JVM, prunes columns and never
funnels the messages through one partition."""

import os

from parley.plans import chat


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_moderation_plan(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    plan = _plan(chat.moderate_batch(spark, tables))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "Window" not in plan
    # only the needed columns are read from the chat table
    assert "ReadSchema: struct<seq:bigint,user_name:string,text:string>" in plan


def test_reports_aggregate_map_side(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    plan = _plan(chat.banned_users(spark, tables))
    assert "partial_min" in plan and "partial_count" in plan
    assert "PushedFilters" in plan


# Jobs whose single-partition step works on bounded summaries: the merge of
# fixed-size quantile sketches, and the prefix over one row per range bucket.
BOUNDED_SINGLE_PARTITION = {"approx_author_activity_quantiles", "late_message_report", "replace_term_list", "term_version_impact"}
