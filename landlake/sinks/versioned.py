"""Tables replaced as a whole by committing new versions.

Each version's data goes to a fresh folder; a one-row JSON manifest is
written after the data, under ``manifests/version=N``.  Spark's commit
protocol makes a manifest visible only once its write job has committed, so
readers that take the highest visible manifest see either the old or the
new version, never a partial one.  Nothing is ever deleted or overwritten: a
second writer racing for the same version number fails instead.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("data_path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("properties", T.StringType()),
    T.StructField("version", T.IntegerType()),
])


class VersionedTable:
    """A table under ``root`` whose current version is named by a manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_dir(self) -> str:
        return f"{self.root}/manifests"

    def manifests(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest_dir)
        except AnalysisException:
            return None

    def current(self) -> dict | None:
        manifests = self.manifests()
        if manifests is None:
            return None
        row = manifests.orderBy(F.desc("version")).first()
        if row is None:
            return None
        out = row.asDict()
        out["properties"] = json.loads(out["properties"] or "{}")
        return out

    def read(self, manifest: dict | None = None) -> DataFrame:
        manifest = manifest or self.current()
        if manifest is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(manifest["data_path"])

    def new_data_path(self) -> str:
        return f"{self.root}/data/{uuid.uuid4().hex}"

    def commit(self, df: DataFrame, properties: dict | None = None) -> dict:
        """Write ``df`` as the next version, then publish its manifest."""
        data_path = self.new_data_path()
        df.write.mode("errorifexists").parquet(data_path)
        return self.commit_path(data_path, properties)

    def commit_if_changed(self, df: DataFrame) -> dict:
        """Write ``df`` as the next version, unless the current one holds the same rows."""
        data_path = self.new_data_path()
        df.write.mode("errorifexists").parquet(data_path)
        written = self.spark.read.parquet(data_path)
        row_hash = F.xxhash64(*written.columns).cast("decimal(38,0)")
        digest = str(written.agg(F.sum(row_hash)).first()[0])
        current = self.current()
        if current is not None and current["properties"].get("digest") == digest:
            return current
        return self.commit_path(data_path, {"digest": digest})

    def commit_path(self, data_path: str, properties: dict | None = None, rows: int | None = None) -> dict:
        """Publish an already written, complete folder as the next version; its ``rows`` are counted if not given."""
        current = self.current()
        version = 1 if current is None else int(current["version"]) + 1
        rows = self.spark.read.parquet(data_path).count() if rows is None else rows
        manifest = {"data_path": data_path, "rows": rows,
                    "created_at": dt.datetime.now(dt.timezone.utc).isoformat(),
                    "properties": json.dumps(properties or {}, sort_keys=True)}
        body = T.StructType(MANIFEST_SCHEMA.fields[:4])
        (self.spark.createDataFrame([manifest], body)
         .coalesce(1).write.mode("errorifexists")
         .json(f"{self.manifest_dir}/version={version}"))
        return {**manifest, "version": version, "properties": properties or {}}
