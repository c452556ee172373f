"""Entity resolution for movies relisted under a new id, which whole-document deduplication can't detect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverscreen.functions.casts import digest, trim_to_null
from silverscreen.operators.components import find_connected_components
from silverscreen.operators.documents import filter_with_id
from silverscreen.operators.joins import join_lookup
from silverscreen.registry import query
from silverscreen.sources.inputs import read_movie_bronze
from silverscreen.staging import cached


def identity_clusters(bronze_df: DataFrame) -> DataFrame:
    """Return each movie id with its cluster id (the smallest id in the cluster) and the cluster size.

    Two ids match if they have the same absolute runtime and the same title or overview, ignoring case and padding.
    Clusters are the connected components of these matches. Ids that share a match key are linked to the smallest
    of them rather than pairwise, so a common title produces only one edge per id.
    """
    movies_df = filter_with_id(bronze_df)
    keys_df = movies_df.select(
        "id",
        F.explode(F.array(_match_key("title"), _match_key("overview"))).alias("trait"),
    )
    with cached(
        keys_df.filter(F.isnotnull("trait")).distinct(), eager=True
    ) as distinct_keys_df:
        key_stats_df = distinct_keys_df.groupBy("trait").agg(
            F.min("id").alias("first_id"), F.count("*").alias("ids")
        )
        edges_df = join_lookup(
            distinct_keys_df, key_stats_df.filter(F.col("ids") > 1), ["trait"], "inner"
        ).select("id", "first_id")
        components_df = find_connected_components(edges_df).toDF("id", "cluster_id")
    sizes_df = components_df.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members_df = join_lookup(components_df, sizes_df, ["cluster_id"]).unionByName(
        sizes_df.withColumn("id", F.col("cluster_id"))
    )
    singleton_defaults = {
        "cluster_id": F.coalesce("cluster_id", "id"),
        "cluster_size": F.coalesce("cluster_size", F.lit(1)),
    }
    return (
        movies_df.select("id")
        .distinct()
        .join(members_df, "id", "left")
        .withColumns(singleton_defaults)
    )


@query
def movie_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ids that refer to the same movie.

    A movie relisted under a new id would otherwise be counted twice.
    """
    return identity_clusters(read_movie_bronze(spark, data_dir))


def _match_key(text_field: str) -> Column:
    """Hash the absolute runtime and a normalised text field. Returns null if either is missing, zero or empty."""
    runtime = F.col("movies.runtime")
    abs_runtime = F.when(runtime != 0, F.replace(runtime.cast("string"), F.lit("-")))
    return digest(
        F.concat(
            abs_runtime,
            F.lit(f" {text_field} "),
            F.lower(trim_to_null(F.col("movies")[text_field])),
        )
    )
