"""Test the predefined corpus queries and the pipeline on the sample tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.support import assert_matches_sql, collect_sorted_rows
from trendboard.llm import queries, queries_sql
from trendboard.llm.decontamination import find_contamination
from trendboard.llm.workspace import materialize
from trendboard.sources.tables import read_table


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


def test_url_verdicts_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), queries_sql.URL_VERDICTS, data_dir
    )


def test_contamination_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_contamination(spark, data_dir),
        queries_sql.BENCHMARK_CONTAMINATION,
        data_dir,
    )


def test_toxicity_has_high_recall_and_few_false_positives_on_holdout(spark, samples):
    data_dir = str(samples / "sf0.1")
    holdout_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = holdout_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    positive_rates = dict(
        collect_sorted_rows(
            labelled_df.groupBy("toxic").agg(F.avg("predicted").alias("share"))
        )
    )
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.9


def test_every_stage_takes_effect_and_keeps_good_documents(spark, data_dir):
    results = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    (
        raw_df,
        filtered_df,
        line_deduped_df,
        doc_deduped_df,
        decontaminated_df,
        manifest_df,
    ) = results
    assert all(docs.dtypes == raw_df.dtypes for docs in results[1:-1])

    labelled_df = read_table(spark, data_dir, "labels").join(
        filtered_df, "doc_id", "left"
    )
    retention_rates = dict(
        collect_sorted_rows(
            labelled_df.groupBy("quality").agg(
                (F.count("text") / F.count("*")).alias("share")
            )
        )
    )
    assert retention_rates[0] < 0.5 and retention_rates[1] > 0.97
    lines_df = line_deduped_df.select(
        F.explode(F.split("text", "\n")).alias("line")
    ).filter(F.trim("line") != "")
    assert (
        lines_df.count() == lines_df.distinct().count()
        and line_deduped_df.filter("n_chars != length(text)").isEmpty()
    )
    assert (
        filtered_df.count()
        > line_deduped_df.count()
        >= doc_deduped_df.count()
        > decontaminated_df.count()
        > 0.75 * raw_df.count()
    )
    assert (
        find_contamination(decontaminated_df, read_table(spark, data_dir, "benchmark"))
        .filter("contaminated")
        .isEmpty()
    )
    assert collect_sorted_rows(
        manifest_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(decontaminated_df, "doc_id")


def test_pipeline_runs_on_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
