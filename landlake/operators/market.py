"""Market report over the listings fetched in each crawl round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landlake.functions.json import is_json_string, json_number, variant_type
from landlake.operators.crawl import parsed_bodies
from landlake.operators.ordering import range_slices

_LEVELS = ["round_id", "by_district", "by_band", "district", "band"]


def round_offers(details: DataFrame) -> DataFrame:
    """Each listing's last readable detail of a round: its ``district``, ``price``, ``size`` and size ``band``."""
    ads = parsed_bodies(details.where("status = 200")).where(
        variant_type(F.try_variant_get("_json", "$.ad", "variant")).startswith("OBJECT"))
    name = F.try_variant_get("_json", "$.ad.area_name", "variant")
    found = ads.select("round_id", "list_id", "fetched_at", "fetch_id", F.struct(
        F.when(is_json_string(name), F.variant_get(name, "$", "string")).alias("district"),
        json_number(F.col("_json"), "$.ad.price").alias("price"),
        json_number(F.col("_json"), "$.ad.size").alias("size")).alias("ad"))
    last = found.groupBy("round_id", "list_id").agg(F.max_by("ad", F.struct("fetched_at", "fetch_id")).alias("ad"))
    band = (F.when(F.col("size") < 50, "under 50").when(F.col("size") < 100, "50 to 100")
            .when(F.col("size").isNotNull(), "100 and up"))
    return last.select("round_id", "ad.*").withColumn("band", band)


def exact_medians(rows: DataFrame, group: str, value: Column) -> DataFrame:
    """``group`` and the exact ``median`` of its non-null values.

    Equal values are counted first.  What is left is sliced along group and
    value, so that no task needs all values of a large group.
    """
    counts = rows.select(group, value.alias("value")).where("value is not null").groupBy(group, "value").agg(
        F.count("*").alias("n"))
    sliced = range_slices(counts, [F.col(group), F.col("value")])
    along = Window.partitionBy(group).orderBy("_part")
    slices = sliced.groupBy(group, "_part").agg(F.sum("n").alias("size")).select(
        group, "_part", (F.sum("size").over(along) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy(group)).alias("total"))
    inside = Window.partitionBy("_part", group).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = sliced.withColumn("upto", F.sum("n").over(inside)).join(slices, [group, "_part"])
    end = F.col("before") + F.col("upto")

    def holds(position: str) -> Column:
        return (F.expr(position) < end) & (F.expr(position) >= end - F.col("n"))

    middle = placed.where(holds("(total - 1) div 2") | holds("total div 2"))
    return middle.groupBy(group).agg(((F.min("value") + F.max("value")) / 2).alias("median"))


def market_report(details: DataFrame) -> DataFrame:
    """Offers, median price and median price per square metre of every round, with all subtotals.

    A round is broken down by district and size band, by either and by neither,
    from one pass over the offers; ``by_district`` and ``by_band`` tell a
    subtotal from a group of listings whose district or size is unknown.
    """
    price_m2 = F.when(F.col("size") > 0, F.col("price") / F.col("size"))
    kept = [F.struct(F.lit(d).alias("by_district"), F.lit(b).alias("by_band")) for d in (True, False) for b in (True, False)]
    offers = (round_offers(details).select("*", price_m2.alias("price_m2"), F.inline(F.array(*kept)))
              .withColumn("district", F.when(F.col("by_district"), F.col("district")))
              .withColumn("band", F.when(F.col("by_band"), F.col("band")))
              .select(F.struct(*_LEVELS).alias("level"), "price", "price_m2"))
    report = offers.groupBy("level").agg(F.count("*").alias("n_offers"))
    for name, value in (("median_price", "price"), ("median_price_m2", "price_m2")):
        medians = exact_medians(offers, "level", F.col(value)).withColumnRenamed("median", name)
        report = report.join(medians, "level", "left")
    return report.select("level.*", "n_offers", "median_price", "median_price_m2")
