"""Queries that run the operators on the full tables of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    forall,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from textscreen.llm import sharding, url_filter
from textscreen.llm.decontamination import find_contamination
from textscreen.llm.language import fit_language, identify_language
from textscreen.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from textscreen.llm.pieces import PieceModel, encode_pieces
from textscreen.llm.search import is_finite, sparse_vector, top_k
from textscreen.llm.tables import read_table, sanitise_text
from textscreen.llm.toxicity import fit_toxicity, score_toxicity
from textscreen.llm.url_filter import ALLOW, BLOCK, Rule
from textscreen.operators.frames import repartition_if_small
from textscreen.sources.workspace import new_scratch_path

TOXICITY_THRESHOLD = 0.7
SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
CHARS_PER_FILE = 256_000_000
VECTOR_SCALE = 64
QUERY_STRIDE = 20
NEAREST_VECTORS = 20
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out for evaluation."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_words",
        "neighbours",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 shards balanced by row count, and read back per-row metadata."""
    docs = read_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "shards")
    sharded = sharding.assign_shards(
        docs, SHARD_DIMENSIONS, SHARDS, size="n_chars", file_size=CHARS_PER_FILE
    )
    sharding.write_shards(sharded, path, SHARD_DIMENSIONS)
    return sharding.read_shards(spark, path).select(
        "doc_id",
        (octet_length(sanitise_text()).cast("long") + 1).alias("size"),
        crc32(sanitise_text()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding by quantised inner product."""
    quantised = transform("embedding", lambda x: floor(x * VECTOR_SCALE))
    vector = when(forall("embedding", is_finite), sparse_vector(quantised))
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return top_k(queries, vectors, NEAREST_VECTORS, skip_own_id=True)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing an edit distance of up to 10%."""
    docs = repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    contamination = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return contamination.select("doc_id", "contaminated", "matches")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, hashing the token ids and decoded text for comparison."""
    docs = repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return encode_pieces(docs, PieceModel.load(), decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("ARRAY<STRING>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to host reputation seeded from them."""
    pages = read_table(spark, data_dir, "pages")
    edges = url_filter.link_edges(pages).unionByName(url_filter.domain_edges(pages))
    seeds = url_filter.rule_seeds(pages, URL_RULES)
    verdicts = url_filter.filter_urls(
        pages.select("page_id", "url"), URL_RULES, edges, seeds
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a quarter of them held out for evaluation."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    held_out = _in_fold(2, of=4)
    model = fit_language(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        col("lang_coverage").alias("coverage"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
