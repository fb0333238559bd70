"""Schema-agnostic helpers for filtering and sampling documents and attaching result columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.operators.joins import fits_broadcast


def text_key() -> Column:
    """Return a hash key for ``text``, treating null as an empty string."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def join_label_keys(docs: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Join the distinct ``labels`` to ``docs`` on ``doc_id``, adding each match's ``text_key`` and ``columns``."""
    return docs.select("doc_id", text_key().alias("text_key"), *columns).join(
        labels.distinct(), "doc_id"
    )


def sample_texts(
    docs: DataFrame, keys: DataFrame, max_texts: int, seed: int = 0
) -> DataFrame:
    """Return the distinct ``text`` for up to ``max_texts`` ``text_key`` values, sampled deterministically by hash."""
    sampled_keys = (
        keys.select("text_key")
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "text_key"))
        .limit(max_texts)
    )
    texts = docs.select("text").fillna("")
    return texts.join(
        F.broadcast(sampled_keys), text_key() == F.col("text_key"), "left_semi"
    ).distinct()


def document_key() -> Column:
    """Return a key that sorts by id, nulls first, and distinguishes texts that share an id or have a null id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def exclude_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the ``key`` column of ``keys``, which should be cheap to read."""
    return _join_on_keys(docs, key, keys, "left_anti")


def select_one_row_per_key(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return one row, chosen by hash, per ``key`` found in ``keys``. Each task shuffles at most one row per key."""
    row = F.struct("*")
    selected_row = F.min_by(row, F.xxhash64(F.to_json(row))).alias("doc")
    return (
        _join_on_keys(docs, key, keys, "left_semi")
        .groupBy(key)
        .agg(selected_row)
        .select("doc.*")
    )


def unpack_doc_struct(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``doc`` struct and add the ``results`` columns, overwriting fields of the same name."""
    doc = F.col("doc")
    for name, value in results.items():
        doc = doc.withField(name, value)
    return df.select(doc.alias("doc")).select("doc.*")


def _join_on_keys(docs: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    keys = keys.select("key")
    return docs.join(
        F.broadcast(keys) if fits_broadcast(keys) else keys, key == keys["key"], how
    )
