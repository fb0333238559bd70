"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trendboard.plans import (
    coverage,
    deliveries,
    learning,
    outbreaks,
    quality,
    rankings,
    reports,
    revisions,
    streams,
    totals,
    trends,
)

TOPICS = (
    rankings,
    trends,
    reports,
    coverage,
    totals,
    quality,
    outbreaks,
    learning,
    deliveries,
    revisions,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for topic in TOPICS
    for name, member in vars(topic).items()
    if inspect.isfunction(member)
    and member.__module__ == topic.__name__
    and not name.startswith("_")
}
