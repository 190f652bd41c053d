"""Near-duplicate documents by an exact Jaccard join over word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  The join is a grouped prefix join:

1. Shingles are ordered, rare ones first.  Similar sets must then share one of
   the first 20 % of their shingles, their prefix.
2. Equal sets collapse into one class, and classes with equal prefix and size
   into one group.  Only groups that share a prefix shingle are compared, and
   length and position rule out most of those.
3. Group pairs are expanded to their classes.  A bit map of each set, with a bit or
   two per shingle, gives a least number of differing shingles.  That rules out
   nearly all classes that aren't similar without reading their sets.
4. What is left connects classes into small parts.  Each set goes once to the
   task that has its part, where all links are found as matrix products, block
   by block, so that no pair becomes a row.

To find the parts, a shingle's groups are first compared with one leader each,
the group with the fewest rarer shingles.  What these pairs connect needs no
further comparison; all other pairs get one.

Defined cases: texts shorter than a shingle are one shingle; texts without
words have an empty set and link with nothing; rows that repeat an id count as
one document, linked by any of its texts, but each has its own links; rows
without an id are grouped and counted like all others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlake.llm.batches import most_frequent, text_bytes
from landlake.llm.components import connected_components
from landlake.llm.shingles import shingle_sets
from landlake.session import new_run_dir, ship_package

SIMILARITY_PERCENT = 80
# Shingles that go last in the order, because they are the most frequent ones.
FREQUENT_SHINGLES = 100_000
# Shingles a task looks at together when it searches for repeated ones.
COUNTED_TOGETHER = 4_000_000
# Most classes that are broadcast to pick out their texts; beyond it, they are joined.
BROADCAST_CLASSES = 500_000
# Fewest bits in the map of a set.
MAP_BITS = 1024
# Classes and shingles of a part in one block, and shingles compared at a time, when links are found.
BLOCK_CLASSES = 512
BLOCK_SET_SHINGLES = 2_000_000
BLOCK_SHINGLES = 4096


def _digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def frequent_shingles(texts: DataFrame, size: int = FREQUENT_SHINGLES) -> np.ndarray:
    """At most ``size`` of the most frequent shingles of distinct texts, most frequent last.

    Tasks report shingles that repeat among those they look at together, so
    unique ones, nearly all of a corpus, are never shuffled.  The order decides
    only how fast the join is, not what it finds.
    """
    def repeated(batches):
        def flush():
            found = np.sort(np.concatenate([np.zeros(0, np.int64), *sets.values()]))
            edges = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1], [True]))[:len(found) + 1])
            counts = np.diff(edges)
            return pa.RecordBatch.from_arrays(
                [pa.array(found[edges[:-1][counts > 1]]), pa.array(counts[counts > 1], pa.int64())],
                ["shingle", "n"])

        sets, held = {}, 0
        for found in shingle_sets(text for batch in batches for text in text_bytes(batch.column("text"))):
            key = _digest(found)
            if key not in sets:
                sets[key] = found
                held += len(found)
            if held >= COUNTED_TOGETHER:
                yield flush()
                sets, held = {}, 0
        if held:
            yield flush()

    folder = new_run_dir(texts.sparkSession, "shingle-counts")
    (texts.select("text").mapInArrow(repeated, "shingle long, n long")
     .groupBy("shingle").agg(F.sum("n").alias("n")).write.parquet(folder))
    top = most_frequent(texts.sparkSession.read.parquet(folder), size).collect()
    return np.array([row.shingle for row in sorted(top, key=lambda row: (row.n, row.shingle))], np.int64)


def _prefix(shingles: np.ndarray, known: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The first shingles in the global order: others by value, then frequent ones by rank."""
    length = len(shingles) - -(-SIMILARITY_PERCENT * len(shingles) // 100) + 1
    if not len(known):
        return shingles[:length]
    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    frequent = known[at] == shingles
    rare = shingles[~frequent][:length]
    if len(rare) == length:
        return rare
    last = shingles[frequent][np.argsort(rank[at[frequent]])]
    return np.concatenate((rare, last[:length - len(rare)]))


def _bit_map(shingles: np.ndarray) -> np.ndarray:
    """One bit per remainder of shingles: whether an odd number of them has it.

    The number of bits is a power of two and at least that of the shingles.
    """
    size = max(MAP_BITS, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else MAP_BITS
    bits = np.bincount(shingles & (size - 1), minlength=size) & 1
    return np.packbits(bits.astype(bool)).view(np.int64)


def _shingled(texts: DataFrame) -> DataFrame:
    """Per row: its ids, set size, digests of the set and of its prefix, the prefix and a bit map of the set."""
    order = frequent_shingles(texts)
    by_value = np.argsort(order)
    shared = texts.sparkSession.sparkContext.broadcast((order[by_value], by_value))

    def shingle(batches):
        known, rank = shared.value
        for batch in batches:
            sizes, sets, prefixes, maps = [], [], [], []
            for found in shingle_sets(text_bytes(batch.column("text"))):
                sizes.append(len(found))
                sets.append(_digest(found))
                prefixes.append(_prefix(found, known, rank) if len(found) else found)
                maps.append(_bit_map(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(sets, pa.binary()), pa.array([_digest(p) for p in prefixes], pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(maps, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n", "set_key", "prefix_key", "prefix", "bits"])

    return texts.mapInArrow(shingle, "doc_id long, text_key long, n long, set_key binary, prefix_key binary, "
                                     "prefix array<long>, bits array<long>")


def _may_be_similar(n_a: Column, at_a: Column, n_b: Column, at_b: Column) -> Column:
    """Whether sets whose first common shingle stands at these places can be similar enough."""
    most = F.least(n_a - at_a, n_b - at_b)
    return most * (100 + SIMILARITY_PERCENT) >= (n_a + n_b) * SIMILARITY_PERCENT


def _folded(bits: Column, other: Column) -> Column:
    """A bit map, brought to the size of the ``other`` one if it is twice as large."""
    size = F.size(other)
    return F.when(F.size(bits) == 2 * size, F.zip_with(
        F.slice(bits, 1, size), F.slice(bits, size + 1, size), lambda a, b: a.bitwiseXOR(b))).otherwise(bits)


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The class pairs ``(a, b)`` whose bit maps allow them to be similar enough.

    Sets differ in at least as many shingles as their maps in bits, so no
    similar pair is lost.  Sets whose maps still have different sizes when
    folded once are too different in size; their number of bits is null.
    """
    side = [classes.select(F.col("class_id").alias(name), F.struct("n", "bits").alias(f"of_{name}")) for name in "ab"]
    of_a, of_b = F.col("of_a.bits"), F.col("of_b.bits")
    differing = F.aggregate(
        F.zip_with(_folded(of_a, of_b), _folded(of_b, of_a), lambda a, b: F.bit_count(a.bitwiseXOR(b))),
        F.lit(0), lambda total, bits: total + bits)
    both = F.col("of_a.n") + F.col("of_b.n")
    return (pairs.join(side[0], "a").join(side[1], "b")
            .where(differing * (100 + SIMILARITY_PERCENT) <= both * (100 - SIMILARITY_PERCENT)).select("a", "b"))


def _link(cell: pa.Table) -> pa.Table:
    """Per class of a cell: the documents of other classes that are similar enough, and a class they all lead to.

    A cell has one or two blocks of a part; of two, only pairs across them count.
    """
    ids, first = np.unique(cell.column("class_id").to_numpy(), return_index=True)
    cell = cell.take(first)
    sets = [np.asarray(s.values) for s in cell.column("shingles")]
    sizes = np.array([len(s) for s in sets])
    block = cell.column("block").to_numpy()
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    width = min(BLOCK_SHINGLES, int(column[-1]) + 1 if len(column) else 1)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[row[low:high], column[low:high] - start] = 1
        common += (has @ has.T).astype(np.int64)
    similar = common * 100 >= (sizes[:, None] + sizes - common) * SIMILARITY_PERCENT
    if cell.column("low")[0].as_py() != cell.column("high")[0].as_py():
        similar &= block[:, None] != block
    np.fill_diagonal(similar, False)
    lead = np.full(len(sets), -1)
    for i in range(len(sets)):
        reached = np.arange(len(sets)) == i if lead[i] < 0 else np.zeros(0, bool)
        while reached.any():
            lead[reached] = i
            reached = similar[reached].any(axis=0) & (lead < 0)
    return pa.table({"class_id": ids, "leads_to": ids[lead],
                     "links": pa.array(similar @ cell.column("copies").to_numpy(), pa.int64())})


def _linked(texts: DataFrame, classes: DataFrame, parts: DataFrame) -> DataFrame:
    """``class_id``, ``leads_to`` and ``links`` of the classes of all parts, once per cell that has them."""
    placed = classes.join(parts, F.col("class_id") == F.col("node")).select(
        "class_id", "copies", "n", "set_key", "doc_id", "text_key", F.col("component").alias("part"))
    large = placed.groupBy("part").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("n") / BLOCK_SET_SHINGLES)).alias("blocks")).where("blocks > 1")
    placed = (placed.join(large, "part", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks"))))
    folder = new_run_dir(texts.sparkSession, "placed-classes")
    placed.write.parquet(folder)
    placed = texts.sparkSession.read.parquet(folder)
    if placed.count() <= BROADCAST_CLASSES:
        placed = F.broadcast(placed)
    names = ["part", "blocks", "block", "class_id", "copies"]

    def shingle(batches):
        seen = set()
        for batch in batches:
            rows, sets = [], []
            for i, (key, found) in enumerate(zip(batch.column("set_key"), shingle_sets(text_bytes(batch.column("text"))))):
                key = key.as_py()
                if key not in seen and key == _digest(found):
                    seen.add(key)
                    rows.append(i)
                    sets.append(found)
            taken = batch.select(names).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(sets, pa.list_(pa.int64()))],
                                             [*names, "shingles"])

    same = texts["doc_id"].eqNullSafe(placed["doc_id"]) & (texts["text_key"] == placed["text_key"])
    cells = (texts.join(placed, same).select("text", "set_key", *names)
             .mapInArrow(shingle, "part long, blocks long, block long, class_id long, copies long, shingles array<long>")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("part", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "class_id", "copies", "shingles"))
    return cells.groupBy("part", "low", "high").applyInArrow(_link, "class_id long, leads_to long, links long")


def _grouped(documents: DataFrame, text_column: str) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``component`` and ``n_links`` of every row.

    ``component`` is null for texts without words.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "near-duplicates")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key(text_column).alias("text_key"),
                             F.col(text_column).cast("string").alias("text"))
    shingled = written(_shingled(texts), "shingled")
    same_set = shingled.where("n > 0").groupBy("set_key").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key")).alias("example"),
        *(F.first(name).alias(name) for name in ("n", "prefix_key", "prefix", "bits")))
    classes = written(same_set.select(F.monotonically_increasing_id().alias("class_id"), "example.*", "set_key",
                                      "copies", "n", "prefix_key", "prefix", "bits"), "classes")
    groups = classes.groupBy("prefix_key", "n").agg(F.min("class_id").alias("group_id"), F.count("*").alias("members"))
    # Classes that another one stands for.
    others = written(classes.select("prefix_key", "n", "class_id").join(groups.where("members > 1"), ["prefix_key", "n"])
                     .where("class_id != group_id").select("group_id", "class_id"), "others")

    # Where groups meet: prefix shingles that at least two of them have.
    postings = (classes.join(others.select("class_id"), "class_id", "left_anti")
                .select(F.col("class_id").alias("group_id"), F.col("n").cast("int").alias("n"),
                        F.posexplode("prefix").alias("at", "shingle")))
    by_shingle = "partition by shingle"
    meeting = written(
        postings.select("*", F.expr(f"min(struct(at, group_id, n)) over ({by_shingle})").alias("leader"),
                        F.expr(f"max(group_id) over ({by_shingle})").alias("last"),
                        F.expr(f"min(group_id) over ({by_shingle})").alias("first"))
        .where("first != last").select("shingle", "at", "group_id", "n", "leader"), "meeting")

    to_leaders = (meeting.where(F.col("group_id") != F.col("leader.group_id"))
                  .where(_may_be_similar(F.col("n"), F.col("at"), F.col("leader.n"), F.col("leader.at")))
                  .select(F.col("leader.group_id").alias("a"), F.col("group_id").alias("b")).distinct())
    in_groups = others.toDF("a", "b")
    likely = written(_likely(to_leaders.union(in_groups), classes), "first-pairs")
    parts = connected_components(likely)

    # All other pairs: classes that meet but are not yet connected.
    members = others.union(meeting.select("group_id", F.col("group_id").alias("class_id")).distinct()).union(
        others.select("group_id", F.col("group_id").alias("class_id"))).distinct()
    placed = written(members.join(parts, F.col("class_id") == F.col("node"), "left")
                     .select("group_id", "class_id", F.coalesce("component", "class_id").alias("part")), "members")
    open_lists = (meeting.select("shingle", "at", "group_id", "n").join(placed, "group_id")
                  .select("*", F.expr(f"min(part) over ({by_shingle})").alias("low"),
                          F.expr(f"max(part) over ({by_shingle})").alias("high"))
                  .where("low != high").select("shingle", "at", "n", "class_id", "part"))
    open_lists = written(open_lists, "open")
    a, b = open_lists.alias("a"), open_lists.alias("b")
    across = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.part") < F.col("b.part"))
                    & _may_be_similar(F.col("a.n"), F.col("a.at"), F.col("b.n"), F.col("b.at")))
    inside = placed.alias("a").join(placed.alias("b"), (F.col("a.group_id") == F.col("b.group_id"))
                                    & (F.col("a.part") < F.col("b.part")))
    ids = [F.col("a.class_id").alias("a"), F.col("b.class_id").alias("b")]
    more = written(_likely(across.select(*ids).union(inside.select(*ids)).distinct(), classes), "other-pairs")

    linked = written(_linked(texts, classes, connected_components(likely.union(more))), "linked")
    parts = connected_components(linked.select(F.col("class_id").alias("a"), F.col("leads_to").alias("b")))
    found = (classes.select("set_key", "class_id", "copies")
             .join(parts, F.col("class_id") == F.col("node"), "left")
             .join(linked.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id", "left")
             .select("set_key", F.coalesce("component", "class_id").alias("component"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return written(shingled.select("doc_id", "text_key", F.col("n").alias("n_shingles"), "set_key")
                   .join(found, "set_key", "left").drop("set_key"), "found")


def _text_key(text_column: str) -> Column:
    return F.xxhash64(F.col(text_column).cast("string"))


def near_duplicates(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every row of ``documents``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included; it is null if no row there has an id.  ``n_links`` counts the
    other rows whose text is similar enough, exact copies included.
    """
    spark = documents.sparkSession
    found = _grouped(documents, text_column)
    # Documents that repeat an id tie the components of their texts together.
    folder = new_run_dir(spark, "repeated-ids")
    (found.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("rows"))
     .where("rows > 1 and low is not null").drop("rows").write.parquet(folder))
    repeated = spark.read.parquet(folder)
    ties = connected_components(found.join(repeated.where("low != high"), "doc_id").select(
        F.col("component").alias("a"), F.col("low").alias("b")))
    found = (found.join(repeated.select("doc_id", "low"), "doc_id", "left")
             .withColumn("component", F.coalesce("component", "low"))
             .join(ties.toDF("component", "tied"), "component", "left")
             .withColumn("component", F.coalesce("tied", "component")))
    names = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """One row of every group of near duplicates: the one with the smallest id, rows without an id last.

    All rows without words stay.
    """
    keys = ["no_id", "id", "text_key"]
    id_keys = [F.col("doc_id").isNull().alias("no_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id")]
    kept = (_grouped(documents, text_column).where("component is not null")
            .select("component", F.struct(*id_keys, "text_key").alias("row"))
            .groupBy("component").agg(F.min("row").alias("row")).select("row.*"))
    has_words = F.coalesce(F.col(text_column).cast("string"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    rows = documents.where(has_words).select(*id_keys, _text_key(text_column).alias("text_key"), F.struct("*").alias("row"))
    return (rows.dropDuplicates(keys).join(kept, keys, "left_semi").select("row.*")
            .union(documents.where(~has_words)))
