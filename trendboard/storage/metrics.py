"""Record a run's dataset size and execution time in a JSON metrics file."""

from pyspark.sql import SparkSession

from trendboard.storage.files import Location


def record_metrics(
    spark: SparkSession, path: str, dataset_size: int, seconds: float, **counts: int
) -> None:
    """Upsert ``dataset_size``, ``execution_time`` and any extra counts as strings, preserving the file's other keys."""
    file = Location(spark, path)
    existing_metrics = file.read_json() if file.exists() else {}
    metrics = {"dataset_size": str(dataset_size), "execution_time": f"{seconds:.3f}"}
    file.write_json(
        existing_metrics
        | metrics
        | {name: str(count) for name, count in counts.items()},
        replace=True,
    )
