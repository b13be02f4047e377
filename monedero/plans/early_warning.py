"""Early warning: how likely an open loan is to be written off within half a year.

A loan is written off once it is more than 120 days past due, so what counts is how far it is
from there, how many servicing reports it has left to get there, and whether it is in arrears
at all. New loans have no history and are told apart. A logistic regression learns the odds
from loans whose half year had passed by the training date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monedero.functions.columns import lit_date
from monedero.operators.loans import PAID_OFF, WRITTEN_OFF
from monedero.plans.warehouse import Warehouse

HORIZON_DAYS = 180
TRAINED_UNTIL = dt.date(2024, 3, 31)
WRITE_OFF_DPD = 121
REPORTS_PAST_TERM = 3
FEATURES = ["is_new", "is_late", "dpd_months", "reports_left", "needed_pace"]


def open_positions(wh: Warehouse) -> DataFrame:
    """Snapshots of open loans with the model's features and ``written_off_180d``.

    Features use the snapshot alone, so nothing later reaches them. The outcome is null
    while the half year after the snapshot isn't over.
    """
    ahead = Window.partitionBy("loan_id").orderBy(F.unix_date("snapshot_on")).rangeBetween(1, HORIZON_DAYS)
    outcome = F.coalesce(F.max(F.col("status_key") == WRITTEN_OFF).over(ahead), F.lit(False))
    over = F.date_add("snapshot_on", HORIZON_DAYS) <= lit_date(wh.end)
    left = F.col("instalments_total") + REPORTS_PAST_TERM - F.col("period_no")
    return (
        wh.loan_snapshots.select("loan_id", "period_no", "snapshot_on", "instalments_total", "balance", "dpd", "status_key",
                                 F.when(over, outcome).alias("written_off_180d"))
        .where((F.col("balance") > 0) & ~F.col("status_key").isin(WRITTEN_OFF, PAID_OFF))
        .withColumns({
            "is_new": (F.col("period_no") == 0).cast("double"),
            "is_late": (F.col("dpd") > 0).cast("double"),
            "dpd_months": F.col("dpd") / 30,
            "reports_left": F.greatest(F.lit(0.0), F.least(F.lit(HORIZON_DAYS / 30), left.cast("double"))),
        })
        # Months past due to be gained with each report; at most two, also where none is left.
        .withColumn("needed_pace", F.least(F.lit(2.0), F.coalesce(
            F.try_divide(F.lit(WRITE_OFF_DPD / 30) - F.col("dpd_months"), F.col("reports_left")), F.lit(2.0))))
    )


def train_write_off_model(positions: DataFrame, until: dt.date = TRAINED_UNTIL) -> PipelineModel:
    """Fit on the positions whose outcome was known on the day ``until``.

    Two rows of half a weight, one written off and one not, make the odds finite and the
    model defined when there is no such loan, or no loan at all.
    """
    known = positions.where(F.date_add("snapshot_on", HORIZON_DAYS) <= lit_date(until))
    rows = known.select(*FEATURES, F.col("written_off_180d").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    prior = positions.sparkSession.range(2).select(
        *[F.lit(0.0).alias(name) for name in FEATURES], F.col("id").cast("double").alias("label"), F.lit(0.5).alias("weight")
    )
    regression = LogisticRegression(labelCol="label", weightCol="weight", regParam=1e-4, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(rows.union(prior))


def write_off_risk(wh: Warehouse, until: dt.date = TRAINED_UNTIL) -> DataFrame:
    """Every open position after the day ``until`` with its probability of being written off."""
    positions = open_positions(wh)
    scored = train_write_off_model(positions, until).transform(positions.where(F.col("snapshot_on") > lit_date(until)))
    return scored.select(
        "loan_id", "period_no", "snapshot_on", vector_to_array("probability")[1].alias("probability"), "written_off_180d"
    )
