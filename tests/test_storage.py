"""Tests for the table store, scratch tables, metrics and exports."""

import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day, timestamp_at_hour
from trendboard.storage.exports import (
    FORMATS,
    SUPERSEDED_DIR,
    export_result,
    read_export,
)
from trendboard.storage.metrics import record_metrics
from trendboard.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_dir,
)

SCHEMA = "key bigint, value bigint"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 5
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_dir(mock_spark, "table")


def test_record_metrics_preserves_unrelated_keys(spark, tmp_path: Path):
    file = tmp_path / "metrics.json"
    record_metrics(spark, str(file), 20, 30)
    file.write_text(
        json.dumps(json.loads(file.read_text()) | {"owner": "edited by hand"})
    )
    record_metrics(spark, str(file), 7, 1.5)
    assert json.loads(file.read_text()) == {
        "owner": "edited by hand",
        "dataset_size": "7",
        "execution_time": "1.500",
    }


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_preserves_values(spark, tmp_path, file_format):
    rows = [
        (
            day(1),
            ['a "b", c', " d\\", "e\nf"],
            " x\ny ",
            0.1,
            timestamp_at_hour(1.0000001),
        ),
        (day(2), [], "", None, None),
        (day(3), None, None, -1e-300, timestamp_at_hour(7 * 24 + 2.5)),
    ]
    result = spark.createDataFrame(
        rows,
        "day date, names array<string>, text string, score double, at timestamp_ntz",
    )
    export_result(result, str(tmp_path / "out"), file_format)
    assert_same_rows(
        read_export(spark, str(tmp_path / "out"), result.schema, file_format), rows
    )
    with pytest.raises(Exception, match="already exists"):
        export_result(result, str(tmp_path / "out"), file_format)


def test_replace_archives_previous_export_and_preserves_unrelated_files(
    spark, tmp_path
):
    path = str(tmp_path / "out")
    for n_rows in (5, 2):
        export_result(spark.range(n_rows), path, replace=True)
    with pytest.raises(Exception, match="failed on purpose"):
        export_result(
            spark.range(9).filter(F.raise_error("failed on purpose").isNull()),
            path,
            replace=True,
        )
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count()
        == 2
    )
    assert [
        spark.read.parquet(str(folder)).count()
        for folder in (tmp_path / SUPERSEDED_DIR).iterdir()
    ] == [5]

    (tmp_path / "out/notes.txt").write_text("someone else's")
    with pytest.raises(FileExistsError, match="not just an earlier export"):
        export_result(spark.range(1), path, replace=True)
