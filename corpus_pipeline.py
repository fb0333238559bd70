"""Convert raw documents to training sequences: quality filtering, deduplication, decontamination and packing.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
return the ``documents`` columns and pass extra columns through unchanged, regardless of their names. All columns
are nullable, text is never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendboard.llm.decontamination import drop_contaminated
from trendboard.llm.line_dedup import dedup_lines
from trendboard.llm.quality import drop_low_quality
from trendboard.llm.queries import sequence_manifest, trusted_ids
from trendboard.llm.simhash import drop_near_duplicates
from trendboard.llm.workspace import materialize
from trendboard.session import create_session
from trendboard.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity exceeds the threshold for their language.

    Each row is scored on its own text and language, so duplicate rows get the same result. Null text is treated as
    empty, rows with a null language form one group, and rows exactly at the threshold are kept.
    """
    return drop_low_quality(docs, trusted_ids(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate and near-duplicate lines, drop documents left empty, and recompute ``n_chars``.

    Each line is kept in the document with the lowest ID (nulls first). Null and blank texts pass through
    unchanged, and duplicate rows get the same result.
    """
    return dedup_lines(docs, drop_emptied=True).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash fingerprint, keeping one per near-duplicate group.

    The lowest ID is kept (nulls last). Duplicate rows collapse to one, and null and wordless texts form one group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text.

    Each row is evaluated independently, regardless of its ID. Null and wordless texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write token sequences to ``path`` (a temporary directory by default) and return their manifest.

    Every row is packed regardless of its ID. Null or empty text produces one sequence with only the EOS token.
    """
    return sequence_manifest(docs, path=path)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage.

    ``path`` is a new output directory where the sequences persist after the Spark application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(
            pack(spark, docs, sf_dir, path)
            if stage is pack
            else stage(spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences")
    options = parser.parse_args()
    run(create_session(), options.data_dir, options.output).groupBy(
        "length"
    ).count().orderBy("length").show()
