"""Deduplicate web archive payloads by replacing duplicates with revisit records that reference one original."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendboard.llm.tasks import as_bytes
from trendboard.llm.warc import (
    RECORD_SCHEMA,
    RESPONSE,
    REVISIT,
    labelled_digest,
    new_record_id,
    read_archives,
    write_archives,
)
from trendboard.llm.workspace import materialize
from trendboard.operators.joins import lookup_join

# Standard WARC profile for revisits whose payload is identical to that of the referenced record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_payload_bytes: int = 0
) -> None:
    """Rewrite the archives at ``source`` to the new directory ``target``, keeping each payload's earliest capture."""
    write_archives(
        deduplicate(
            materialize(read_archives(spark, source)),
            min_payload_bytes=min_payload_bytes,
        ),
        target,
    )


def deduplicate(
    records: DataFrame, priority: Column | None = None, min_payload_bytes: int = 0
) -> DataFrame:
    """Convert responses with duplicate payloads of at least ``min_payload_bytes`` to revisits, keeping one original.

    The original is the response with the highest ``priority`` (nulls rank lowest), by default the earliest. Ties go
    to the highest record id, and records sharing the original's id remain responses. A new revisit keeps its URI,
    date and HTTP headers, and gets a new id. Existing revisits are also updated to reference the original, and all
    other records pass through unchanged. Null payloads are treated as empty, and extra columns are dropped.

    Only headers are grouped by digest, and each task shuffles one per digest regardless of the number of duplicates.
    """
    if priority is None:
        priority = -F.unix_micros(F.try_to_timestamp("warc_date"))
    is_response, is_revisit = (
        F.col("record_type") == record_type for record_type in (RESPONSE, REVISIT)
    )
    payload = as_bytes(F.col("payload"))
    digest = F.coalesce("payload_digest", F.when(is_response, labelled_digest(payload)))
    records = records.select(
        *RECORD_SCHEMA.names, priority.alias("preference")
    ).withColumn("payload_digest", digest)

    # SHA-1 collisions can be forged, so a second hash must also match before a payload is dropped.
    header = F.struct(
        "preference",
        "record_id",
        "target_uri",
        "warc_date",
        F.xxhash64(payload).alias("check"),
    )
    is_candidate = is_response & (F.length(payload) >= min_payload_bytes)
    originals = materialize(
        records.filter(is_response | is_revisit)
        .select("payload_digest", F.when(is_candidate, header).alias("header"))
        .groupBy("payload_digest")
        .agg(F.max("header").alias("original"), F.count("*").alias("n_records"))
        .filter(F.col("original").isNotNull() & (F.col("n_records") > 1))
        .drop("n_records")
    )

    is_not_original = ~F.col("record_id").eqNullSafe(F.col("original.record_id"))
    is_duplicate = (
        is_response & is_not_original & (F.col("original.check") == F.xxhash64(payload))
    )
    needs_reference = is_duplicate | (is_revisit & F.col("original").isNotNull())
    updates = {
        "record_type": (is_duplicate, F.lit(REVISIT)),
        "record_id": (
            is_duplicate,
            new_record_id(F.col("record_id"), F.col("original.record_id")),
        ),
        "profile": (is_duplicate, F.lit(IDENTICAL_PAYLOAD_PROFILE)),
        "payload": (is_duplicate, F.lit(b"")),
        "refers_to": (needs_reference, F.col("original.record_id")),
        "refers_to_uri": (needs_reference, F.col("original.target_uri")),
        "refers_to_date": (needs_reference, F.col("original.warc_date")),
    }
    joined = lookup_join(records, originals, ["payload_digest"], ["record_id"], "left")
    updated = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, (condition, value) in updates.items()
    }
    return joined.select(
        *(updated.get(name, F.col(name)).alias(name) for name in RECORD_SCHEMA.names)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of the given ``columns`` from the response that holds each revisit's payload.

    Records are joined on ``payload_digest``. If several responses match, the one with the highest values in
    ``columns`` is used. ``original`` is null for non-revisit records and unmatched revisits, and overwrites any
    existing column of that name. ``records`` is scanned several times, so it should be materialized. Include
    ``payload`` in ``columns`` to restore the content.
    """
    is_response, is_revisit = (
        F.col("record_type") == record_type for record_type in (RESPONSE, REVISIT)
    )
    revisit_digests = records.filter(is_revisit).select("payload_digest").distinct()
    responses = (
        records.filter(is_response)
        .groupBy("payload_digest")
        .agg(F.max(F.struct(*columns)).alias("original"))
    )
    originals = materialize(
        responses.join(revisit_digests, "payload_digest").withColumn(
            "record_type", F.lit(REVISIT)
        )
    )

    packed = records.select(
        "payload_digest", "record_type", "record_id", F.struct("*").alias("record")
    )
    joined = lookup_join(
        packed, originals, ["payload_digest", "record_type"], ["record_id"], "left"
    )
    return joined.select(
        F.col("record").withField("original", F.col("original")).alias("record")
    ).select("record.*")
