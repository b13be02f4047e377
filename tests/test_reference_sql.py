"""Every analysis and warehouse table against its independent DuckDB formulation."""

import pytest

from compare import assert_same_rows, duck_connection
from conftest import data_dir
from monedero.plans import  warehouse
from monedero.plans.warehouse import Warehouse
TABLES = {
    "customers": warehouse.CUSTOMER_VERSIONS_SQL,
    "transactions": warehouse.TRANSACTION_FACT_SQL,
    "loan_terms": warehouse.LOAN_TERMS_SQL,
    "loan_snapshots": warehouse.LOAN_SNAPSHOT_FACT_SQL,
    "merchants": warehouse.MERCHANT_DIMENSION_SQL,
    "transaction_rejects": warehouse.TRANSACTION_REJECTS_SQL,
    "position_rejects": warehouse.POSITION_REJECTS_SQL,
}
SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request, spark):
    path = data_dir(request.param)
    return Warehouse.from_path(spark, path), duck_connection(path)


@pytest.mark.parametrize("table", sorted(TABLES))
def test_warehouse_table_matches_sql(scale, table):
    wh, con = scale
    assert_same_rows(getattr(wh, table), con, TABLES[table])
