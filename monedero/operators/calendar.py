"""Calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monedero.functions.columns import (
    BUSINESS_END,
    BUSINESS_START,
    DAY_NAMES,
    MONTH_NAMES,
    date_key,
    label_from_list,
    lit_date,
)


def build_calendar(
    spark: SparkSession, holidays: DataFrame, start=BUSINESS_START, end=BUSINESS_END
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Holiday rows outside the span are ignored; repeated rows count once and a day with
    several names takes the smallest non-null one.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(lit_date(start), lit_date(end))).alias("day")
    )
    names = (
        holidays.where(F.col("holiday_date").between(lit_date(start), lit_date(end)))
        .groupBy("holiday_date")
        .agg(F.min("holiday_name").alias("holiday_name"))
    )
    weekday = (F.weekday("day") + 1).cast("int")
    return (
        days.join(F.broadcast(names), F.col("day") == F.col("holiday_date"), "left")
        .select(
            date_key(F.col("day")).alias("date_key"),
            "day",
            F.year("day").alias("year"),
            F.quarter("day").alias("quarter"),
            F.month("day").alias("month"),
            label_from_list(F.month("day"), MONTH_NAMES).alias("month_name"),
            F.weekofyear("day").alias("iso_week"),
            F.dayofmonth("day").alias("day_of_month"),
            weekday.alias("weekday"),
            label_from_list(weekday, DAY_NAMES).alias("day_name"),
            (weekday >= 6).alias("is_weekend"),
            F.col("holiday_date").isNotNull().alias("is_holiday"),
            "holiday_name",
            ((F.dayofmonth("day") == 15) | (F.col("day") == F.last_day("day"))).alias("is_payday"),
            (F.col("day") == F.last_day("day")).alias("is_month_end"),
        )
    )
