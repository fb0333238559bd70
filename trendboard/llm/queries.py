"""Queries that run each corpus operator on its full input table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendboard.llm.bloom_lm import train_bloom_lm
from trendboard.llm.decontamination import find_contamination
from trendboard.llm.line_dedup import dedup_lines
from trendboard.llm.neighbours import nearest_neighbours
from trendboard.llm.packing import pack_documents
from trendboard.llm.quality import evaluate_quality
from trendboard.llm.revisits import deduplicate, resolve_revisits
from trendboard.llm.selection import join_label_keys
from trendboard.llm.simhash import simhash_groups
from trendboard.llm.toxicity import train_toxicity
from trendboard.llm.url_filter import apply_url_rules
from trendboard.llm.warc import (
    PAGE_ID_FIELD,
    build_response_records,
    read_archives,
    write_archives,
)
from trendboard.llm.workspace import materialize
from trendboard.sources.tables import read_table
from trendboard.storage.scratch import create_scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# The crawl policy, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and return each document with the number of characters removed."""
    docs = _documents(spark, data_dir).select(
        "doc_id", "text", F.length("text").alias("n_before")
    )
    n_removed = F.coalesce(F.col("n_before") - F.length("text"), F.lit(0)).cast("long")
    return dedup_lines(docs).select(
        "doc_id", "text", n_removed.alias("n_chars_removed")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under Bloom filter and unigram models trained on six of seven folds."""
    docs = _documents(spark, data_dir).select(
        "doc_id", _is_in_fold(2, of=7).alias("held_out"), "text"
    )
    model = train_bloom_lm(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.unigrams.n_tokens).cast("long").alias("train_tokens")
    scored = model.unigrams.score(model.score(docs))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its connected component of near-duplicates."""
    groups = simhash_groups(
        _documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the positive labels in four of five folds.

    Negative labels are used only to estimate the class prior over distinct texts.
    """
    docs = _documents(spark, data_dir)
    is_held_out = _is_in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    is_toxic = F.col("toxic") == 1
    text_labels = (
        join_label_keys(docs, labels.select("doc_id", "toxic"))
        .groupBy("text_key")
        .agg(F.max("toxic").alias("toxic"))
    )
    n_toxic, n_labelled = text_labels.agg(
        F.count_if(is_toxic), F.count("toxic")
    ).first()
    # Smooth the prior towards 0.1 so that it is usable with few or no labels.
    model = train_toxicity(
        docs.filter(~is_held_out),
        labels.filter(is_toxic),
        (n_toxic + 0.1) / (n_labelled + 1),
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files, read them back, and return each page's record metadata.

    Among pages with identical HTML, the one with the highest id stores the payload.
    """
    path = path or f"{create_scratch_dir(spark, 'archives')}/pages"
    page_id = F.try_element_at("fields", F.lit(PAGE_ID_FIELD)).cast("long")
    write_archives(
        deduplicate(
            build_response_records(read_table(spark, data_dir, "pages")), page_id
        ),
        path,
    )

    n_bytes = F.length("payload").cast("long").alias("n_bytes")
    records = read_archives(spark, path)
    headers = materialize(
        records.select(
            page_id.alias("page_id"),
            n_bytes,
            "payload_digest",
            "record_type",
            "record_id",
        )
    )
    return resolve_revisits(headers, "page_id", "n_bytes").select(
        "page_id",
        F.coalesce("original.n_bytes", "n_bytes").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences with power-of-two lengths and return the manifest."""
    return sequence_manifest(_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    contamination = find_contamination(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text and whether it passes its language's threshold."""
    return evaluate_quality(_documents(spark, data_dir), trusted_ids(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy verdict and matching rule for each page's URL. URLs are allowed by default."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_structs))
        .toDF("verdict", "host", "path")
    )
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def sequence_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None, path: str | None = None
) -> DataFrame:
    """Pack documents into length buckets at ``path`` and list every chunk with the CRC-32 of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable. Each chunk fills a whole sequence, so
    its offset is always 0.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, max_tokens=2048, path=path
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", offset
    )


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``of`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
