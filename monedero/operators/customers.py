"""Customer dimension with type-2 history, point-in-time lookups and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monedero.functions.columns import (
    AS_OF,
    BUSINESS_END,
    age_years,
    clamp_score,
    lit_date,
    risk_level,
)

CUSTOMER_COLUMNS = [
    "customer_id", "version_no", "valid_from", "valid_to", "is_current",
    "first_name", "last_name", "doc_type", "doc_number", "birth_date", "age",
    "gender", "district", "department", "education", "segment", "score",
    "risk_level", "acquisition_channel", "registered_on",
]

_PROFILE = [
    "first_name", "last_name", "doc_type", "doc_number", "birth_date", "gender",
    "district", "department", "education", "acquisition_channel", "registered_on",
]


def latest_signups(signups: DataFrame) -> DataFrame:
    """One signup per customer_id: the row with the latest updated_at."""
    w = Window.partitionBy("customer_id").orderBy(
        F.col("updated_at").desc(), *[F.col(c).asc_nulls_last() for c in _PROFILE + ["segment", "score"]]
    )
    return signups.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def customer_day_states(signups: DataFrame, changes: DataFrame, last_day=BUSINESS_END) -> DataFrame:
    """(customer_id, day, segment, score and profile) after all changes of each effective day.

    Signups and changes are unioned and shuffled once by customer_id; every later
    window is partitioned by customer_id (or finer), so they all run in that one
    stage. The customer's latest signup (by updated_at) opens the history and gives
    the profile and registration day; changes then apply in order of effective_on,
    recorded_at, change_id, a null field leaving that attribute unchanged. Changes
    effective on or before registration amend the first version; changes of
    customers without a signup, or effective after ``last_day``, are dropped.
    """
    profile = [F.col(c) for c in _PROFILE]
    base = signups.select(
        "customer_id", "segment", "score", *profile, "updated_at",
        F.lit(0).alias("_src"),
        F.lit(None).cast("date").alias("_eff"),
        F.lit(None).cast("timestamp_ntz").alias("_rec"),
        F.lit(None).cast("long").alias("_cid"),
    )
    applied = changes.where(F.col("effective_on") <= lit_date(last_day)).select(
        "customer_id", "segment", "score", *[F.lit(None).cast(signups.schema[c].dataType).alias(c) for c in _PROFILE],
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(1).alias("_src"),
        F.col("effective_on").alias("_eff"),
        F.col("recorded_at").alias("_rec"),
        F.col("change_id").alias("_cid"),
    )
    rows = base.unionByName(applied).repartition("customer_id")
    # The latest signup of each customer; older signup rows drop out.
    latest = Window.partitionBy("customer_id", "_src").orderBy(
        F.col("updated_at").desc(), *[c.asc_nulls_last() for c in profile], "segment", "score"
    )
    rows = rows.withColumn("_rank", F.row_number().over(latest)).where((F.col("_src") == 1) | (F.col("_rank") == 1))
    customer = Window.partitionBy("customer_id")
    carried = rows.select(
        "customer_id", "segment", "score", "_src", "_eff", "_rec", "_cid",
        *[F.max(F.when(F.col("_src") == 0, F.struct(c))).over(customer).getField(c).alias(c) for c in _PROFILE],
        F.max(F.col("_src") == 0).over(customer).alias("_has_signup"),
    ).where("_has_signup")
    carried = carried.withColumn(
        "day", F.when(F.col("_src") == 0, F.col("registered_on")).otherwise(F.greatest("_eff", "registered_on"))
    )
    ordered = Window.partitionBy("customer_id").orderBy("_src", "_eff", "_rec", "_cid")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_of_day = Window.partitionBy("customer_id", "day").orderBy(
        F.col("_src").desc(), F.col("_eff").desc(), F.col("_rec").desc(), F.col("_cid").desc()
    )
    states = carried.select(
        "customer_id", "day", *_PROFILE,
        F.last("segment", ignorenulls=True).over(running).alias("segment"),
        F.last("score", ignorenulls=True).over(running).alias("score"),
        F.row_number().over(last_of_day).alias("_last_of_day"),
    )
    return states.where("_last_of_day = 1").drop("_last_of_day")


def versions_from_states(states: DataFrame) -> DataFrame:
    """Keep the days whose segment or score differs from the previous kept version."""
    by_day = Window.partitionBy("customer_id").orderBy("day")
    changed = (
        F.lag("day").over(by_day).isNull()
        | ~F.lag("segment").over(by_day).eqNullSafe(F.col("segment"))
        | ~F.lag("score").over(by_day).eqNullSafe(F.col("score"))
    )
    kept = states.withColumn("_changed", changed).where("_changed").drop("_changed")
    w = Window.partitionBy("customer_id").orderBy("day")
    next_from = F.lead("day").over(w)
    return kept.select(
        "customer_id",
        F.row_number().over(w).cast("int").alias("version_no"),
        F.col("day").alias("valid_from"),
        F.date_sub(next_from, 1).alias("valid_to"),
        next_from.isNull().alias("is_current"),
        "segment",
        "score",
        *_PROFILE,
    )


def build_customer_versions(
    signups: DataFrame, changes: DataFrame, last_day=BUSINESS_END, as_of=AS_OF
) -> DataFrame:
    """Type-2 customer dimension: one row per customer version.

    Changes for unknown customers or effective after ``last_day`` are dropped. All
    changes of one effective day give at most one new version, and only when segment
    or score (nulls equal) then differs. Score is clamped to 300-950 and banded into
    a risk level; age counts whole 365-day years up to ``as_of``.
    """
    versions = versions_from_states(customer_day_states(signups, changes, last_day))
    score = clamp_score(F.col("score"))
    return (
        versions.withColumn("score", score)
        .withColumn("risk_level", risk_level(F.col("score")))
        .withColumn("age", age_years(F.col("birth_date"), as_of))
        .select(*CUSTOMER_COLUMNS)
    )


def current_versions(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("is_current"))


def attach_customer_version_asof(
    facts: DataFrame, customers: DataFrame, day_col: str = "txn_date", last_day=BUSINESS_END
) -> DataFrame:
    """Attach the customer version valid on each fact's date (nulls when none was).

    A range join made an equi-join: each version is listed once per calendar month it
    covers, and facts join on (customer_id, month) before the exact validity test.
    A customer with many facts is thereby spread over many join keys instead of one,
    and every fact meets only the one or two versions alive in its month.
    """
    end_month = F.trunc(F.coalesce("valid_to", F.greatest("valid_from", lit_date(last_day))), "MM")
    version_months = customers.select(
        F.col("customer_id").alias("_customer_id"),
        F.explode(F.sequence(F.trunc("valid_from", "MM"), end_month, F.expr("INTERVAL 1 MONTH"))).alias("_month"),
        F.col("version_no"),
        F.col("valid_from").alias("_valid_from"),
        F.col("valid_to").alias("_valid_to"),
        F.col("segment"),
        F.col("risk_level"),
    )
    day = F.col(day_col)
    condition = (
        (F.col("customer_id") == F.col("_customer_id"))
        & (F.trunc(day, "MM") == F.col("_month"))
        & (F.col("_valid_from") <= day)
        & (F.col("_valid_to").isNull() | (day <= F.col("_valid_to")))
    )
    return facts.join(version_months, condition, "left").select(
        *facts.columns, "version_no", "segment", "risk_level"
    )


def check_customer_versions(customers: DataFrame) -> DataFrame:
    """Problems in a stored type-2 dimension: overlaps, gaps and current-row counts."""
    w = Window.partitionBy("customer_id").orderBy("version_no")
    prev_to = F.lag("valid_to").over(w)
    has_prev = F.lag("version_no").over(w).isNotNull()
    interval = customers.select(
        "customer_id",
        "version_no",
        F.when(has_prev & (prev_to.isNull() | (F.col("valid_from") <= prev_to)), "overlap")
        .when(has_prev & (F.col("valid_from") > F.date_add(prev_to, 1)), "gap")
        .alias("problem"),
    ).where(F.col("problem").isNotNull())
    current = (
        customers.groupBy("customer_id")
        .agg(F.count(F.when(F.col("is_current"), 1)).alias("_current"))
        .where("_current <> 1")
        .select("customer_id", F.lit(1).alias("version_no"), F.lit("current_count").alias("problem"))
    )
    return interval.unionByName(current)
