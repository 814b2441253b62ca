"""Group merchants that share social accounts, directly or transitively.

Groups are the connected components of a graph, found by alternating large-star and small-star steps (Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, and a chain of n merchants
converges in about log n steps.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    when,
)

from shopgrade.functions.commerce import BAD_GRADE
from shopgrade.functions.numbers import null_to_zero
from shopgrade.functions.text import strip
from shopgrade.operators.relational import salted_join, union_all
from shopgrade.storage.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    joined = salted_join(edges, min_parents, ["parent"], spread_by="node", how="left")
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined = salted_join(edges, min_parents, ["node"], spread_by="parent")
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    children = edges.select("node", lit(True).alias("has_parent"))
    endpoints = union_all([children, edges.select(col("parent").alias("node"))])
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("has_parent").alias("has_parent")
    )
    return degrees.filter(col("has_parent") & (col("degree") > 1)).isEmpty()


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its component, as `parent`. Input edges must point to a smaller `parent`.

    The minimum node of each component has no row in the result.
    """
    edges = materialize(edges.filter(col("node") != col("parent")).distinct())
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(edges):
        edges = materialize(next(steps)(edges).distinct())
    return edges


def connected_components(
    memberships: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Like `connected_components_from_edges`, for members that are connected by a shared `link_col` value."""
    parents = memberships.groupBy(link_col).agg(F.min(member_col).alias("parent"))
    edges = salted_join(memberships, parents, [link_col], spread_by=member_col).select(
        col(member_col).alias("node"), "parent"
    )
    return connected_components_from_edges(edges)


def linked_merchants(
    clients: DataFrame, social_metrics: DataFrame, video_rollup: DataFrame
) -> DataFrame:
    """Group clients that share a username or a video account, directly or transitively.

    A shared audience raises the score of every merchant in a group. `group_key` is the group's minimum client key.
    """
    accounts = union_all(
        [
            social_metrics.select(
                "client_key", "platform", lower(strip(col("username"))).alias("name")
            ),
            video_rollup.select("client_key", "platform", col("open_id").alias("name")),
        ]
    )
    memberships = accounts.filter(col("name") != "").select(
        "client_key", concat_ws(":", "platform", "name").alias("account")
    )
    components = connected_components(
        materialize(memberships.distinct()), "client_key", "account"
    )
    group_sizes = components.groupBy(col("parent").alias("group_key")).agg(
        (count("*") + 1).alias("group_size")
    )
    client_groups = (
        clients.select("client_key")
        .distinct()
        .join(components, col("client_key") == col("node"), "left")
        .select("client_key", coalesce("parent", "client_key").alias("group_key"))
    )
    return salted_join(
        client_groups, group_sizes, ["group_key"], spread_by="client_key", how="left"
    ).select(
        "client_key", "group_key", coalesce("group_size", lit(1)).alias("group_size")
    )


def group_exposure(
    client_groups: DataFrame, panel: DataFrame, standing: DataFrame
) -> DataFrame:
    """Aggregate panel revenue and debt grades per `linked_merchants` group, whose members may default together.

    `n_graded` counts the members with a worst grade in `standing`, and `n_bad` those among them that are delinquent.
    """
    revenue = panel.groupBy("client_key").agg(
        F.sum("purchase_revenue").alias("revenue")
    )
    grade = col("worst_situation_12m")
    members = client_groups.join(revenue, "client_key", "left").join(
        standing, "client_key", "left"
    )
    return members.groupBy("group_key").agg(
        count("*").alias("group_size"),
        null_to_zero(F.sum("revenue")).alias("revenue"),
        count(grade).alias("n_graded"),
        count_if(grade >= BAD_GRADE).alias("n_bad"),
        F.max(grade).alias("worst_grade"),
    )
