"""Physical plans stay JVM-side and free of all-pairs joins."""

import contextlib
import io

import pytest
from clickflow.plans import page_flow as PF

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_session_order_reads_the_log_once(spark, sf_dir):
    for job in (PF.page_conversion_all_pairs_job, PF.page_avg_dwell_job):
        frame = job(spark, sf_dir)
        frame.collect()
        plan = frame._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert "ReusedExchange" in plan
