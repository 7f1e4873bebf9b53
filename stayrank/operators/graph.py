"""Traversals and connected components on the k-nearest-neighbour graph of listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.operators.frames import summarise, union_by_name
from stayrank.operators.history import get_latest_bookings
from stayrank.operators.neighbours import most_similar
from stayrank.operators.skew import lookup_join
from stayrank.sources.scratch import materialize

EDGES_PER_LISTING = 3


def build_knn_edges(catalog: DataFrame, k: int = EDGES_PER_LISTING) -> DataFrame:
    """Build directed edges (``source``, ``target``) from each listing to its ``k`` most similar scored listings."""
    neighbours = most_similar(catalog, k).filter("listing_sim IS NOT NULL")
    return materialize(
        neighbours.selectExpr("listing_id_x AS source", "listing_id_y AS target"),
        "links",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with a ``component``, the id of one node in that component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration every node takes
    the label with the lowest hash among itself and its neighbours, and nodes sharing a label are merged.
    The graph shrinks geometrically, so even a long path takes a logarithmic number of iterations.
    """
    label_mappings = []
    edges = materialize(edges.select("source", "target"), "edges")
    while not edges.isEmpty():
        step = len(label_mappings)
        min_hash_node = (
            f"IF(xxhash64({step}, source) < xxhash64({step}, target), source, target)"
        )
        endpoints = edges.selectExpr(
            "explode(array(source, target)) AS node", f"{min_hash_node} AS label"
        )
        labels = materialize(
            summarise(
                endpoints, ["node"], label=f"min_by(label, xxhash64({step}, label))"
            ),
            "labels",
        )
        label_mappings.append(labels)
        for endpoint_col in ("source", "target"):
            edges = lookup_join(
                edges, labels.withColumnRenamed("node", endpoint_col), [endpoint_col]
            )
            edges = edges.drop(endpoint_col).withColumnRenamed("label", endpoint_col)
        contracted_edges = edges.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges = materialize(
            contracted_edges.filter("source <> target").distinct(), "edges"
        )

    components = edges.selectExpr("source AS node", "target AS component")
    for labels in reversed(label_mappings):
        joined_df = lookup_join(
            labels, components.withColumnRenamed("node", "label"), ["label"], "left"
        )
        components = materialize(
            joined_df.selectExpr("node", "coalesce(component, label) AS component"),
            "components",
        )
    return components


def find_mutual_components(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Group listings into connected components, using only edges that exist in both directions."""
    undirected_edges = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    mutual_edges = summarise(
        undirected_edges, ["source", "target"], directions="count(*)"
    ).filter("directions = 2")
    degrees = summarise(
        mutual_edges.selectExpr("explode(array(source, target)) AS node"),
        ["node"],
        links="count(*)",
    )
    components = connected_components(mutual_edges)
    groups = summarise(
        components, ["component"], group_id="min(node)", group_size="count(*)"
    )
    connected_nodes = lookup_join(components, groups, ["component"]).join(
        degrees, "node"
    )
    return catalog.join(
        connected_nodes, F.col("listing_id") == F.col("node"), "left"
    ).selectExpr(
        "listing_id",
        "coalesce(group_id, listing_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
        "int(coalesce(links, 0)) AS link_count",
    )


def find_reachable_listings(
    start_nodes: DataFrame, edges: DataFrame, max_hops: int
) -> DataFrame:
    """Return the shortest distance in ``hops`` from each ``start`` to every ``listing_id`` within ``max_hops``."""
    frontier = start_nodes.selectExpr("start", "start AS source").distinct()
    reachable_by_hop = []
    for hops in range(1, max_hops + 1):
        frontier = (
            lookup_join(frontier, edges, ["source"])
            .selectExpr("start", "target AS source")
            .distinct()
        )
        reachable_by_hop.append(
            frontier.selectExpr("start", "source AS listing_id", f"{hops} AS hops")
        )
    return summarise(
        union_by_name(reachable_by_hop), ["start", "listing_id"], hops="min(hops)"
    )


def find_graph_candidates(
    bookings: DataFrame, edges: DataFrame, max_hops: int
) -> DataFrame:
    """Find the listings within ``max_hops`` of each user's latest booking that the user hasn't booked.

    Users with the same start node share one traversal.
    """
    start_nodes = materialize(
        get_latest_bookings(bookings).selectExpr("user_id", "listing_id AS start"),
        "starts",
    )
    reachable_listings = materialize(
        find_reachable_listings(start_nodes, edges, max_hops), "walks"
    )
    candidates = lookup_join(start_nodes, reachable_listings, ["start"])
    booked_df = bookings.select("user_id", "listing_id").distinct()
    return candidates.join(booked_df, booked_df.columns, "left_anti").select(
        *booked_df.columns, "hops"
    )
