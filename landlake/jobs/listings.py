"""Jobs that attach listing attributes and apply question filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landlake.jobs.files import scan_corpus_lenient
from landlake.jobs.tables import read_table
from landlake.operators import listings, valuation


def listing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently read documents with price, area and district from their text."""
    return listings.listing_documents(scan_corpus_lenient(spark, data_dir))


def extract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price in VND of every document: the first number before “tỷ”, times 10^9."""
    return listing_documents(spark, data_dir).select("file_path", "price")


def extract_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area in square metres of every document: the digits before the first “m2”."""
    return listing_documents(spark, data_dir).select("file_path", "area")


def extract_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """District of every document: the first “quận” and its number."""
    return listing_documents(spark, data_dir).select("file_path", "location")


def filter_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each question, how many listings its location and price filter keeps."""
    return listings.filter_listings(read_table(spark, data_dir, "questions"),
                                    listing_documents(spark, data_dir))


def crawled_listing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored crawl payloads as listing documents with their attributes."""
    return listings.crawled_listing_documents(read_table(spark, data_dir, "stored_listings"))


def price_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and price quartiles of the priced listings of each district."""
    return listings.price_by_district(listing_documents(spark, data_dir))


def comparable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's price per square metre beside the median of comparable listings."""
    return valuation.comparable_prices(listing_documents(spark, data_dir))
