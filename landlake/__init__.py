"""landlake: a Spark-native toolkit for a property-listing data platform.

It collects listings incrementally, turns document files into keyed messages,
ingests message streams into a domain-partitioned Parquet lake with per-batch
statistics, extracts price, area and district from Vietnamese listing text,
chunks and embeds documents into a versioned vector index, and answers whole
tables of questions with filtered top-k similarity search and a generator the
caller supplies.

Every operator is a plain ``DataFrame -> DataFrame`` function built from the
DataFrame API, so Catalyst can push filters and prune columns through it.
"""

__version__ = "0.1.0"
