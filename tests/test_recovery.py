"""Test that results can be recomputed after executor loss."""

import pytest

from tests.comparing import assert_results_equal
from tickwarden.operators.skew import HOT_ROWS_SETTING
from tickwarden.plans import surveillance


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when their executors are lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    "query", [surveillance.order_chain_roots, surveillance.rapid_ordering_trailing]
)
def test_query_with_intermediate_results_recovers_from_executor_loss(
    spark, awkward_folder, query
):
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "8")
    result = query(session, awkward_folder)
    expected = result.toArrow()
    simulate_executor_loss(spark)
    assert_results_equal(result, expected)
