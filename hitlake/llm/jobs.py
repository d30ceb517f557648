"""The operations of this package applied to the tables of a catalog.

Each job takes (spark, root), where root holds `documents.parquet`,
`benchmark.parquet` and `pages.parquet`, and returns its result for all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.benchmark_leaks import find_leaks
from hitlake.llm.language import detect_languages, learn
from hitlake.llm.main_text import labelled_pages, learn_weights, main_text
from hitlake.llm.near_duplicates import near_duplicate_groups
from hitlake.llm.near_vectors import near_vector_groups
from hitlake.llm.packing import pack
from hitlake.llm.phrases import collocations
from hitlake.llm.repeated_lines import remove_repeated_lines
from hitlake.llm.repeated_passages import remove_repeated_passages
from hitlake.llm.search import search
from hitlake.llm.secret_scan import PATTERN_KINDS, scan_secrets
from hitlake.llm.shards import shard_linked
from hitlake.sources.catalog import read_table


def vocabulary() -> str:
    """The vocabulary file for packing, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> F.Column:
    """One document in five, chosen by its id, which no language model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    found = detect_languages(docs.select("doc_id", "text"), learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "language.*")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of the pattern spans, and all spans as text."""
    found = scan_secrets(read_table(spark, root, "documents"))
    count = [F.expr(f"CAST(size(filter(secrets, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    by_pattern = joined.format(f"filter(secrets, s -> s.kind IN {PATTERN_KINDS})")
    return found.select("doc_id", *count, F.sha2(F.expr(by_pattern), 256).alias("base_sha256"), F.expr(joined.format("secrets")).alias("spans"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into contexts of up to 2048 tokens, one row per piece, ids as a checksum."""
    pieces = pack(read_table(spark, root, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with weights learned from pages that mark theirs."""
    pages = read_table(spark, root, "pages")
    texts = main_text(pages, learn_weights(labelled_pages(pages)), keep=("url",))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item, and a digest of the items found."""
    found = find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.expr("CAST(size(array_distinct(flatten(transform(hits, h -> sequence(h.start, h.start + h.length - 1))))) AS BIGINT)")
    items = F.expr("array_join(array_sort(transform(items, i -> CAST(i AS STRING))), ',')")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat passages of earlier documents."""
    return remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages that occur earlier: word counts and a digest of the kept text."""
    found = remove_repeated_passages(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of 40 shards of equal row counts, equal texts together."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("bigint").alias("size")
    facts = F.struct("doc_id", size, F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")).alias("document")
    # The facts of a document serve as its id, so that rows without an id and repeated ones are placed each.
    documents = read_table(spark, root, "documents").select(facts, F.unhex(F.md5("text")).alias("same_text")).checkpoint()
    return shard_linked(documents, "document", "same_text", 40).select("document.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of nearly equal documents, on four-word shingles, for every document; the first of each is kept."""
    found = near_duplicate_groups(read_table(spark, root, "documents"), words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each document whose id is divisible by 50, by BM25 on whole texts."""
    docs = read_table(spark, root, "documents")
    return search(docs, docs.where(F.col("doc_id") % 50 == 0))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Group of nearly equal embeddings for every vector; the first of each is kept."""
    found = near_vector_groups(read_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, root, "documents"))
