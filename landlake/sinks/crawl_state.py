"""Committed crawl state: one manifest per round naming all of its tables.

A round commits in waves: the outcomes and payloads of each wave are written
once and named by the round's log, so a stopped round resumes with the first
wave that is missing.  The round's own manifest then names the new per-id
state, the known-id snapshot, the reports and the payload folders of all waves
so far.  A reader sees the previous round or this one, never a mix.  Payloads
are only ever appended; nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlake.operators.crawl import STATE_COLUMNS
from landlake.sinks.versioned import VersionedTable

# A part holds the outcome of each id asked for, with its payload if that is ok.
PART_SCHEMA = "list_id string, outcome string, payload string"


class CrawlStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifests = VersionedTable(spark, f"{self.root}/rounds")

    def last_commit(self) -> dict | None:
        return self.manifests.current()

    def last_round(self) -> int:
        current = self.last_commit()
        return 0 if current is None else int(current["properties"]["round"])

    def state(self) -> DataFrame | None:
        current = self.last_commit()
        return None if current is None else self.manifests.read(current)

    def known_ids(self) -> DataFrame:
        current = self.last_commit()
        if current is None:
            raise FileNotFoundError(f"no committed crawl round under {self.root}")
        return self.spark.read.parquet(current["properties"]["known_path"])

    def payloads(self) -> DataFrame:
        """``list_id`` and ``payload`` of every stored listing."""
        current = self.last_commit()
        if current is None:
            raise FileNotFoundError(f"no committed crawl round under {self.root}")
        return (self.read_parts(current["properties"]["payload_parts"])
                .where(F.col("outcome").isin("stored_before", "ok")).select("list_id", "payload"))

    def state_with_payloads(self) -> DataFrame:
        state, payloads = self.state(), self.payloads().withColumnRenamed("list_id", "_id")
        return state.join(payloads, F.col("list_id").eqNullSafe(F.col("_id")), "left").drop("_id")

    def read_parts(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(PART_SCHEMA).parquet(*paths)

    def round_log(self, round_id: int) -> VersionedTable:
        """The ids to fetch in a round; its manifests name the waves committed so far."""
        return VersionedTable(self.spark, f"{self.root}/waves/{round_id}")

    def report(self, name: str) -> DataFrame:
        """A report committed with the last round (e.g. ``discovery``)."""
        current = self.last_commit()
        if current is None or name not in current["properties"].get("reports", {}):
            raise FileNotFoundError(f"no report {name!r} in the last crawl commit")
        return self.spark.read.parquet(current["properties"]["reports"][name])

    def commit_round(self, state: DataFrame, round_id: int, new_parts: list[str],
                     reports: dict[str, DataFrame] | None = None) -> dict:
        """Commit the state after ``round_id`` and the payload parts that the round added.

        The known-id snapshot is derived from the written state, so a rerun
        task cannot change what was committed.
        """
        previous = self.last_commit()
        state_path = f"{self.root}/state/{uuid.uuid4().hex}"
        state.select(*STATE_COLUMNS).write.parquet(state_path)
        known_path = f"{self.root}/known/{uuid.uuid4().hex}"
        (self.spark.read.parquet(state_path).where(F.col("known")).select("list_id")
         .write.parquet(known_path))
        report_paths = {}
        for name, df in (reports or {}).items():
            report_paths[name] = f"{self.root}/reports/{name}/{uuid.uuid4().hex}"
            df.write.parquet(report_paths[name])
        parts = [] if previous is None else previous["properties"]["payload_parts"]
        return self.manifests.commit_path(state_path, {
            "round": round_id, "known_path": known_path, "payload_parts": [*parts, *new_parts],
            "reports": report_paths})
