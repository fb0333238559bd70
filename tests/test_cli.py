"""Tests for the CLI, run against the shared test SparkSession."""

import json
from unittest import mock

import pytest

from tests.support import assert_matches_sql, line, get_reference_sql
from trendboard import cli


@pytest.fixture
def run(spark):
    with mock.patch.object(cli, "create_session", return_value=spark):
        yield lambda *arguments: cli.main([str(argument) for argument in arguments])


def test_top_ten_prints_summary_and_writes_rankings(run, tmp_path, capsys):
    multipliers = {"A": 1, "B": 2, "C": 3}
    rows = [
        line(name, f"2020-03-0{day}", day * multiplier)
        for name, multiplier in multipliers.items()
        for day in (1, 2, 3)
    ]
    (tmp_path / "in.csv").write_text("\n".join(rows))
    options = (
        "--countries",
        2,
        "--length",
        1,
        "--date-format",
        "yyyy-MM-dd",
        "--format",
        "json",
    )
    run("top-ten", tmp_path / "in.csv", tmp_path / "out", *options)
    assert "2 countries, 6 rows" in capsys.readouterr().out

    lines = [
        text
        for file in tmp_path.glob("out/top_ten/*.json")
        for text in file.read_text().splitlines()
    ]
    assert list(map(json.loads, sorted(lines))) == [
        {"day": "2020-03-01", "top_ten": ["A"]},
        {"day": "2020-03-02", "top_ten": ["B"]},
    ]


def test_top_ten_writes_trend_and_ascending_rankings_and_respects_no_replace(
    spark, run, tmp_path
):
    (tmp_path / "in.csv").write_text(
        "\n".join(line(name, day_num, 4) for name in "AB" for day_num in (1, 2))
    )
    arguments = (
        "top-ten",
        tmp_path / "in.csv",
        tmp_path / "out",
        "--trend",
        "--order",
        "lowest-first",
        "--no-replace",
    )
    run(*arguments)
    assert spark.read.parquet(str(tmp_path / "out/top_ten")).first().top_ten == [
        "B",
        "A",
    ]
    assert [
        row.mov_average
        for row in spark.read.parquet(str(tmp_path / "out/trend")).collect()
    ] == [4] * 4
    with pytest.raises(FileExistsError):
        run(*arguments)


def test_normalize_is_idempotent(spark, run, odd_tables, tmp_path):
    run("normalize", odd_tables, tmp_path, "--recover")
    run("normalize", odd_tables, tmp_path)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "reports")),
        get_reference_sql("normalized_reports"),
        odd_tables,
    )


def test_query_export_overwrites_previous_result(
    spark, run, odd_tables, sample_tables, tmp_path
):
    for data_dir in (odd_tables, sample_tables):
        run(
            "query",
            "country_trend",
            data_dir,
            "--export",
            tmp_path / "trend",
            "--replace",
        )
    exported_df = spark.read.parquet(str(tmp_path / "trend"))
    assert_matches_sql(exported_df, get_reference_sql("country_trend"), sample_tables)


def test_sql_command_can_query_trend_view(spark, run, odd_tables, tmp_path):
    run(
        "sql",
        "SELECT * EXCEPT (is_filled) FROM trend",
        odd_tables,
        "--export",
        tmp_path / "trend",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "trend")),
        get_reference_sql("country_trend"),
        odd_tables,
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["top-ten", "in", "out", "--countries", "2.5"], "not a whole number"),
        (["stream", "lines", "in", "out"], "needs --data-dir"),
        (["query", "nonsense", "in"], "invalid choice"),
        (
            ["--conf", "spark.executor.cores", "show", "store", "top_ten"],
            "not NAME=VALUE",
        ),
    ],
)
def test_rejects_invalid_arguments(run, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        run(*arguments)
    assert complaint in capsys.readouterr().err
