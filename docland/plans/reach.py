"""How many contacts were mailed in any range of days, from one small summary a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.functions.timestamps import utc_date
from docland.runtime import existing_table, new_run_dir, read_table

SKETCH_BITS = 14
"""Size of a summary: two to this power bytes at most, for a typical error of 0.8 percent."""


def daily_reach(mailings: DataFrame) -> DataFrame:
    """``day, contacts``: for each UTC day of sending a sketch of the distinct contacts mailed.

    Sketches are combined on each task before the shuffle, so a busy day costs one per task.
    """
    return (mailings.select(utc_date(F.col("sentAt")).alias("day"), "contact_id").dropna()
            .groupBy("day").agg(F.hll_sketch_agg("contact_id", SKETCH_BITS).alias("contacts")))


def add_to_daily_reach(spark: SparkSession, mailings: DataFrame, path: str) -> None:
    """Add mailings to the summaries stored at ``path``; only the days that they were sent on are rewritten.

    Mailings that were added before change nothing.
    """
    new, known = daily_reach(mailings), existing_table(spark, path)
    if known is not None:
        touched = known.select("day", "contacts").join(new.select("day"), "day", "left_semi")
        new = new.unionByName(touched).groupBy("day").agg(F.hll_union_agg("contacts").alias("contacts"))
    (new.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def reach_between(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` with ``contacts_est``, the distinct contacts mailed from ``first_day`` to ``last_day``, both included.

    Reads the summaries only.  A range meets each of its days once, and there are few days.
    """
    inside = (F.col("day") >= F.col("first_day")) & (F.col("day") <= F.col("last_day"))
    return (ranges.join(days, inside).groupBy(*ranges.columns)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("contacts")).alias("contacts_est")))


def contact_reach_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct contacts mailed between any two calendar months, both included."""
    path = f"{new_run_dir(spark, 'contact_reach_by_range')}/daily_reach"
    add_to_daily_reach(spark, read_table(spark, tables_dir, "mailing_docs"), path)
    days = spark.read.parquet(path).select(F.col("day").cast("date").alias("day"), "contacts")
    months = days.select(F.trunc("day", "month").alias("month")).distinct()
    later = months.select(F.col("month").alias("last_month"))
    ranges = months.withColumnRenamed("month", "first_month").join(later, F.col("first_month") <= F.col("last_month")) \
        .withColumn("first_day", F.col("first_month")).withColumn("last_day", F.last_day("last_month"))
    return reach_between(days, ranges).select("first_month", "last_month", "contacts_est")
