"""Prepayment propensity: learn which open loans are likely to be repaid early.

Features come from the loan's terms, the borrower's current profile and their wallet
activity in the three months before disbursement; the label is whether a loan with
a known outcome (matured by the end of the data) reached zero balance before its
maturity date. Training and scoring run on Spark ML, so both scale with the loans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monedero.functions.columns import SUCCESS, as_date, month_start
from monedero.functions.ordering import reliable_checkpoint
from monedero.operators.loans import PAID_OFF, WRITTEN_OFF
from monedero.plans.warehouse import Warehouse

NUMERIC_FEATURES = [
    "principal_d", "tea_d", "term_days_d", "instalments_total_d", "refinanced_d",
    "score_d", "age_d", "prior_txns", "prior_amount",
]


def loan_features(wh: Warehouse, activity_months: int = 3) -> DataFrame:
    """One row per loan: features, outcome flags and whether the loan is still open."""
    monthly = (
        wh.transactions.where(F.col("status") == SUCCESS)
        .groupBy("customer_id", month_start(F.col("txn_date")).alias("_month"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount"))
    )
    terms = wh.loan_terms
    # Months before disbursement: at most ``activity_months`` rows per loan meet the loan.
    prior = (
        terms.select("loan_id", "customer_id", month_start(F.col("disbursed_on")).alias("_disb_month"))
        .join(monthly, "customer_id")
        .where((F.col("_month") < F.col("_disb_month")) & (F.col("_month") >= F.add_months("_disb_month", -activity_months)))
        .groupBy("loan_id")
        .agg(F.sum("_n").alias("prior_txns"), F.sum("_amount").cast("double").alias("prior_amount"))
    )
    outcome = wh.loan_snapshots.groupBy("loan_id").agg(
        F.max((F.col("balance") == 0) & (F.col("snapshot_on") < F.col("maturity_on"))).alias("_prepaid"),
        F.max_by("status_key", "period_no").alias("_last_status"),
        F.max_by("balance", "period_no").alias("_last_balance"),
    )
    profile = wh.current_customers.select("customer_id", "segment", "score", "age")
    end = F.lit(as_date(wh.end))
    return (
        terms.join(outcome, "loan_id")
        .join(profile, "customer_id", "left")
        .join(prior, "loan_id", "left")
        .select(
            "loan_id", "customer_id", F.coalesce("segment", F.lit("desconocido")).alias("segment"),
            F.col("principal").cast("double").alias("principal_d"),
            F.col("tea").cast("double").alias("tea_d"),
            F.col("term_days").cast("double").alias("term_days_d"),
            F.col("instalments_total").cast("double").alias("instalments_total_d"),
            F.col("refinanced").cast("double").alias("refinanced_d"),
            F.col("score").cast("double").alias("score_d"),
            F.col("age").cast("double").alias("age_d"),
            F.coalesce("prior_txns", F.lit(0)).cast("double").alias("prior_txns"),
            F.coalesce("prior_amount", F.lit(0.0)).alias("prior_amount"),
            F.col("_prepaid").cast("double").alias("label"),
            (F.col("maturity_on") <= end).alias("outcome_known"),
            (~F.col("_last_status").isin(WRITTEN_OFF, PAID_OFF) & (F.col("_last_balance") > 0) & (F.col("maturity_on") > end))
            .alias("is_open"),
        )
    )


def prepayment_pipeline() -> Pipeline:
    imputer = Imputer(
        inputCols=["score_d", "age_d"], outputCols=["score_d", "age_d"], strategy="median"
    )
    indexer = StringIndexer(inputCol="segment", outputCol="segment_ix", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["segment_ix"], outputCols=["segment_vec"])
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + ["segment_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True)
    return Pipeline(stages=[imputer, indexer, encoder, assembler, model])


def _split(features: DataFrame, test_share: float):
    """Deterministic split by a hash of the loan id (reruns and retries agree)."""
    bucket = F.pmod(F.xxhash64("loan_id"), F.lit(1000)) < int(test_share * 1000)
    return features.where(~bucket), features.where(bucket)


@dataclass(frozen=True)
class PrepaymentModel:
    model: PipelineModel
    held_out_auc: float
    held_out_accuracy: float
    majority_accuracy: float


def train_prepayment_model(wh: Warehouse, test_share: float = 0.2, features: DataFrame | None = None) -> PrepaymentModel:
    """Fit on loans with known outcomes and measure on a held-out share of them.

    ``features`` are those of ``loan_features``, if they are at hand. Every step of the fit reads
    them again, so they are computed once and kept.
    """
    features = reliable_checkpoint(loan_features(wh)) if features is None else features
    known = features.where("outcome_known")
    train, test = _split(known, test_share)
    model = prepayment_pipeline().fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("rate"),
    ).first()
    rate = stats["rate"] or 0.0
    return PrepaymentModel(model, auc, stats["acc"] or 0.0, max(rate, 1 - rate))


def prepayment_propensity(wh: Warehouse) -> DataFrame:
    """Open loans with their estimated probability of being prepaid before maturity."""
    features = reliable_checkpoint(loan_features(wh))
    fitted = train_prepayment_model(wh, features=features).model
    open_loans = features.where("is_open")
    scored = fitted.transform(open_loans)
    return scored.select(
        "loan_id", "customer_id",
        F.element_at(vector_to_array(F.col("probability")), 2).alias("prepay_probability"),
    )
