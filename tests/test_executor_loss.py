"""Tests that results can be recomputed after executor loss."""

import pytest

from quarterlight.plans import bookings, contracts, models, renewals
from tests.comparing import assert_same_rows


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and drop cached blocks, as if every executor were lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "job",
    [
        bookings.account_value_tiers,
        contracts.contract_history,
        models.predict_renewal_churn,
        renewals.renewal_risk,
    ],
)
def test_recomputes_same_rows_after_executor_loss(
    spark, awkward_data, as_if_large, job
):
    result = job(spark, awkward_data)
    expected = result.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result.collect(), expected)
