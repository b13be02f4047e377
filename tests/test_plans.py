"""Physical-plan properties: analyses stay JVM-side and global orderings stay distributed."""

import pytest

from conftest import data_dir
from monedero.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.from_path(spark, data_dir("sf0.001"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_dimension_shuffles_once(wh):
    plan = _plan(wh.customers)
    assert plan.count("Exchange ") == 1
    assert plan.count("customer_signups.parquet") == 1
