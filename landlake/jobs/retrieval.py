"""Jobs that chunk, embed, index, search and answer."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlake.jobs.files import scan_corpus_lenient
from landlake.jobs.listings import listing_documents
from landlake.jobs.tables import read_table
from landlake.operators import answering, diversity, keywords, similarity
from landlake.operators.chunking import chunk_documents as chunk_op
from landlake.operators.embedding import embed_texts as embed_op
from landlake.operators.embedding import hashing_encoder
from landlake.plans import index_build, rag
from landlake.session import new_run_dir
from landlake.sources.index import read_index as read_index_op

ENCODER = hashing_encoder(256)


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of every listing document, carrying the document's attributes."""
    return chunk_op(listing_documents(spark, data_dir))


def embed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of every chunk and every question, with the hashing encoder."""
    chunks = chunk_documents(spark, data_dir).select(
        F.lit("chunk").alias("kind"),
        F.concat_ws("#", "file_path", F.col("chunk_id").cast("string")).alias("item_id"), "text")
    questions = read_table(spark, data_dir, "questions").select(
        F.lit("question").alias("kind"), F.col("query_id").cast("string").alias("item_id"),
        F.col("question").alias("text"))
    return embed_op(chunks.unionByName(questions), ENCODER).select("kind", "item_id", "embedding")


def _built_index(spark: SparkSession, data_dir: str) -> str:
    root = new_run_dir(spark, "index")
    index_build.build_index(scan_corpus_lenient(spark, data_dir), root, ENCODER)
    return root


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus chunked, embedded and committed as a new index version; the index read back."""
    return read_index_op(spark, _built_index(spark, data_dir), ENCODER)


def write_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new index version written with its manifest; the current index read back."""
    return build_index(spark, data_dir)


def read_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current index opened after checking its encoder against the question encoder."""
    return read_index_op(spark, _built_index(spark, data_dir), ENCODER)


def index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of an index build: documents read and chunks made."""
    return index_build.index_summary(scan_corpus_lenient(spark, data_dir))


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest 5 vectors to the vector of ``vec_id`` 0."""
    vectors = read_table(spark, data_dir, "embeddings")
    row = vectors.where(F.col("vec_id") == 0).select("embedding").first()
    query = None if row is None else row["embedding"]
    if query is not None and any(x is None or math.isnan(x) for x in query):
        query = None
    return similarity.top_k_search(vectors, query, 5)


def knn_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five nearest other vectors of every vector, by cosine similarity."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    hits = similarity.cosine_top_k(vectors, vectors.withColumnRenamed("vec_id", "neighbour_id"),
                                   query_key="vec_id", candidate_keys=["neighbour_id"],
                                   exclude_self=True)
    return hits.select("vec_id", "rank", "neighbour_id", "score")


def _hits(spark: SparkSession, data_dir: str, filtered: bool) -> tuple[DataFrame, DataFrame]:
    index = read_index_op(spark, _built_index(spark, data_dir), ENCODER)
    questions = read_table(spark, data_dir, "questions")
    return rag.search(questions, index, ENCODER, filtered), index


def similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every question, its k most similar index chunks."""
    return _hits(spark, data_dir, False)[0]


def filtered_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every question, its k most similar chunks among those passing its filter."""
    return _hits(spark, data_dir, True)[0]


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every question, its k best chunks by keywords and similarity together."""
    index = read_index_op(spark, _built_index(spark, data_dir), ENCODER)
    questions = read_table(spark, data_dir, "questions")
    depth = keywords.list_depth(F.col("k"))
    terms = keywords.build_keyword_index(index, new_run_dir(spark, "keyword-index"))
    return keywords.fuse_hits(questions, keywords.keyword_search(questions, terms, depth),
                              rag.search(questions.withColumn("k", depth), index, ENCODER))


def diverse_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every question, its k most similar chunks that also differ from each other."""
    index = read_index_op(spark, _built_index(spark, data_dir), ENCODER)
    return diversity.diverse_search(embed_op(read_table(spark, data_dir, "questions"), ENCODER, text="question"), index)


def build_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's hits rendered as numbered context blocks, in rank order."""
    hits, index = _hits(spark, data_dir, False)
    return answering.build_context(hits, index)


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer prompt of every question that has a context."""
    hits, index = _hits(spark, data_dir, False)
    questions = read_table(spark, data_dir, "questions")
    return answering.render_prompts(questions, answering.build_context(hits, index))


def generate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One generator reply per prompt."""
    return answering.generate_answers(render_prompts(spark, data_dir),
                                      answering.extractive_generator())


def _answers(spark: SparkSession, data_dir: str, filtered: bool) -> DataFrame:
    root = _built_index(spark, data_dir)
    return rag.answer_questions(spark, read_table(spark, data_dir, "questions"), root,
                                ENCODER, answering.extractive_generator(),
                                new_run_dir(spark, "answers"), filtered=filtered)


def rag_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every question answered from its k nearest chunks, or the fixed no-data reply."""
    return _answers(spark, data_dir, False)


def rag_answer_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every question answered under its own filter, or the fixed no-match reply."""
    return _answers(spark, data_dir, True)
