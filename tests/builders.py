"""Small hand-made source tables for unit tests.

All rows here are made up for the tests: ids, names and amounts are invented.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from monedero.plans.warehouse import Warehouse
from monedero.sources.reader import Sources
from monedero.sources.schemas import SOURCE_SCHEMAS

D = Decimal

CHANNELS = [
    ("CH01", "Canal uno", "Digital", "Android", D("0.0200")),
    ("CH02", "Canal dos", "Digital", "iOS", D("0.0200")),
    ("CH03", "Canal tres", "Presencial", None, D("0.1500")),
]
PRODUCTS = [
    ("PRD001", "Express 30", "Préstamo", "Consumo", "PEN", 30, D("1.8500"), D("100"), D("1000"), True, None),
    ("PRD004", "Personal 360", "Préstamo", "Consumo", "PEN", 360, D("0.8500"), D("100"), D("9000"), True, None),
    ("PRD005", "Pago QR", "Pago", "Pagos", "PEN", None, None, D("1"), D("500"), True, None),
    ("PRD006", "Transferencia", "Transferencia", "Pagos", "PEN", None, None, D("1"), D("500"), True, None),
]
STATUSES = [
    (1, "VIG", "Vigente", "Normal", 0, 0, True, D("0.0100"), False),
    (2, "AT1", "Atraso leve", "CPP", 1, 30, True, D("0.0500"), False),
    (3, "AT2", "Atraso moderado", "Deficiente", 31, 60, True, D("0.2500"), False),
    (4, "AT3", "Atraso severo", "Dudoso", 61, 120, True, D("0.6000"), False),
    (5, "CAS", "Castigado", "Perdida", 121, None, True, D("1.0000"), True),
    (6, "CAN", "Cancelado", None, 0, 0, False, D("0.0000"), True),
]


def ts(value: str) -> dt.datetime:
    return dt.datetime.fromisoformat(value)


def day(value: str) -> dt.date:
    return dt.date.fromisoformat(value)


def signup(customer_id, registered_on, segment="Activo", score=700, updated_at="2024-01-01 00:00:00", **kw):
    row = {
        "customer_id": customer_id, "first_name": kw.get("first_name", "Ana"), "last_name": kw.get("last_name", "Pérez"),
        "doc_type": "DNI", "doc_number": "00000000", "birth_date": kw.get("birth_date", day("1990-01-01")),
        "gender": "F", "district": kw.get("district", "Centro"), "department": "Costa", "education": None,
        "segment": segment, "score": score, "acquisition_channel": None, "registered_on": day(registered_on),
        "updated_at": ts(updated_at),
    }
    return tuple(row[f.name] for f in SOURCE_SCHEMAS["customer_signups"].fields)


def txn(txn_id, customer_id, when, amount="10.00", status="Exitosa", product_id="PRD005", merchant_id=None,
        channel_code=1, ingested_at=None):
    return (txn_id, customer_id, product_id, merchant_id, channel_code, ts(when), D(amount), status, None, 100,
            ts(ingested_at or when))


def make_sources(spark, **rows) -> Sources:
    defaults = {"channels": CHANNELS, "products": PRODUCTS, "loan_statuses": STATUSES}
    frames = {}
    for name, schema in SOURCE_SCHEMAS.items():
        data = rows.get(name, defaults.get(name, []))
        frames[name] = spark.createDataFrame(data, schema)
    return Sources(**frames)


def make_warehouse(spark, **rows) -> Warehouse:
    return Warehouse(spark, make_sources(spark, **rows))
