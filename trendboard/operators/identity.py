"""Entity resolution that links a country's alternate spellings and former names by shared codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.operators.joins import salted_join
from trendboard.storage.scratch import materialize


def identity_groups(df: DataFrame) -> DataFrame:
    """Map each country name to its group's canonical (most frequent) name and the group size.

    Names are linked transitively by a shared ``geo_id`` or ``country_code``.
    Each name is connected to the minimum name for each of its codes, so a widely shared code
    produces one edge per name instead of one per pair.
    """
    usage_df = materialize(
        df.groupBy("country", "geo_id", "country_code").agg(
            F.count("*").alias("n_rows")
        )
    )
    codes_df = usage_df.unpivot(
        "country", ["geo_id", "country_code"], "kind", "code"
    ).filter(F.col("code") != "")
    shared_codes_df = (
        codes_df.groupBy("kind", "code")
        .agg(F.min("country").alias("smaller"), F.max("country").alias("last_name"))
        .filter(F.col("smaller") != F.col("last_name"))
    )
    edges_df = salted_join(codes_df, shared_codes_df, ["kind", "code"], ["country"])
    roots_df = connected_components(
        edges_df.select(F.col("country").alias("larger"), "smaller")
    ).toDF("country", "root")

    name_counts_df = usage_df.groupBy("country").agg(F.sum("n_rows").alias("n_rows"))
    members_df = materialize(
        name_counts_df.join(roots_df, "country", "left").withColumn(
            "root", F.coalesce("root", "country")
        )
    )
    most_frequent_name = F.min(
        F.struct((-F.col("n_rows")).alias("fewness"), "country")
    )["country"]
    groups_df = members_df.groupBy("root").agg(
        most_frequent_name.alias("main_name"), F.count("*").alias("group_size")
    )
    return salted_join(members_df, groups_df, ["root"], ["country"]).select(
        "country", "main_name", "group_size"
    )


def merge_reports_by_identity(reports_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Sum the daily cases of each identity group under its canonical name."""
    return (
        reports_df.join(groups_df.select("country", "main_name"), "country")
        .groupBy(F.col("main_name").alias("country"), "date_rep")
        .agg(F.sum("cases").alias("cases"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Rewrite (``larger``, ``smaller``) edges until each node points directly to its component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and the number of steps is logarithmic
    in the path length. Each step is materialized to truncate the query plan.
    """
    edges_df = _materialize_edges(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = _materialize_edges(_large_star(edges_df))
        edges_df = _materialize_edges(_small_star(edges_df))
    return edges_df


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(edges_df.filter(F.col("larger") != F.col("smaller")).distinct())


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("smaller", "larger")).alias("is_larger", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_larger").alias("is_larger"), F.count("*").alias("n_links")
    )
    return degrees_df.filter(
        (F.col("is_larger") == 1) & (F.col("n_links") > 1)
    ).isEmpty()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("larger").agg(F.min("smaller").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("larger", "smaller")
    joined_df = salted_join(
        edges_df, min_neighbours_df, ["smaller"], ["larger"], "left"
    )
    return joined_df.select("larger", F.coalesce("least", "smaller").alias("smaller"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("smaller") == F.col("least"), F.col("larger")).otherwise(
        F.col("smaller")
    )
    joined_df = salted_join(
        edges_df, _min_neighbours(edges_df), ["larger"], ["smaller"]
    )
    return joined_df.select(
        source_node.alias("larger"), F.col("least").alias("smaller")
    )
