"""Listings valued against comparable ones."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landlake.functions.text import fold_digits

# Areas within a tenth of each other are at most one such step apart.
_AREA_STEP = math.log(1.12)


def comparable_prices(listings: DataFrame) -> DataFrame:
    """Each listing's price per square metre beside the median of comparable ones.

    Comparable are the other listings of the district whose area is within a
    tenth of the listing's own.  Listings of one district and area share their
    comparables but for themselves, so prices are counted first and each
    (district, area) looks up its four middle prices once; no pair of listings
    becomes a row.
    """
    district = fold_digits(F.regexp_extract("location", r"(?U)(\d+)", 1))
    valued = listings.where(F.col("price").isNotNull() & F.col("location").isNotNull() & (F.col("area") > 0)).select(
        "file_path", district.alias("district"), "area", (F.col("price") / F.col("area")).alias("price_m2"))
    prices = valued.groupBy("district", F.col("area").alias("other_area"), "price_m2").agg(
        F.count(F.lit(1)).alias("n")).withColumn("step", _step(F.col("other_area")))
    areas = valued.select("district", "area").distinct().withColumn(
        "step", F.explode(F.sequence(_step(F.col("area")) - 1, _step(F.col("area")) + 1)))
    difference = F.abs(F.col("other_area").cast("decimal(20,0)") - F.col("area").cast("decimal(20,0)"))
    near = areas.join(prices, ["district", "step"]).where(difference * 10 <= F.col("area"))

    group = Window.partitionBy("district", "area")
    ranked = near.select("district", "area", "price_m2", F.sum("n").over(group).alias("total"),
                         F.sum("n").over(group.orderBy("price_m2")).alias("upto"))
    # Without the listing itself, total - 1 prices are left; these are their middle ranks.
    low, high = F.floor(F.col("total") / 2), F.floor((F.col("total") - 1) / 2) + 1

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("upto") >= rank, F.col("price_m2")))

    middle = ranked.groupBy("district", "area").agg(
        (F.max("total") - 1).alias("n_comparables"), at(low).alias("low"), at(low + 1).alias("low_next"),
        at(high).alias("high"), at(high + 1).alias("high_next"))

    def without_own(price: str) -> Column:
        """Prices from the listing's own on move up by one rank when it is left out."""
        return F.when(F.col(price) < F.col("price_m2"), F.col(price)).otherwise(F.col(f"{price}_next"))

    median = F.when(F.col("n_comparables") > 0, (without_own("low") + without_own("high")) / 2)
    return valued.join(middle, ["district", "area"]).select(
        "file_path", "district", "price_m2", "n_comparables", median.alias("median_price_m2"),
        (F.col("price_m2") / F.nullif(median, F.lit(0.0))).alias("ratio"))


def _step(area: Column) -> Column:
    return F.floor(F.log(area.cast("double")) / _AREA_STEP)
