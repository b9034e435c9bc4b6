"""Identity resolution: cluster customer records that share an ID, email or phone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions import clean_phone, match_key, non_blank
from cartwake.operators.joins import lookup_join
from cartwake.runtime import materialize_as_table
from cartwake.schemas import PHONE_COLUMNS

# Entered by staff when a customer provides no phone number.
PLACEHOLDER_PHONE = "00000000"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node of the undirected edges `a`-`b`. A component ID is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    In each iteration, every node takes two hops to the lowest-hash neighbour and adopts that node as its
    representative, and the resulting self-loops are dropped. The graph shrinks by a constant fraction per iteration,
    so even a long chain converges in a logarithmic number of progressively smaller iterations. The hash is seeded
    with the iteration number, so task retries are deterministic.
    """
    edges = materialize_as_table(edges.filter("a != b").distinct())
    mappings = []
    while not edges.isEmpty():
        representatives = materialize_as_table(
            _choose_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        edges = materialize_as_table(_contract_edges(edges, representatives))

    components = edges.toDF("node", "component")
    for representatives in reversed(mappings):
        resolved = components.withColumnRenamed("node", "leader")
        components = lookup_join(representatives, resolved, ["leader"]).selectExpr(
            "node", "nvl(component, leader) AS component"
        )
    return components


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS offer"
    )
    first_hop = candidates.groupBy("node").agg(
        F.expr(f"min_by(offer, xxhash64({seed}, offer)) AS via")
    )
    return lookup_join(
        first_hop, first_hop.toDF("via", "leader"), ["via"], "inner"
    ).drop("via")


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            representatives.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            "inner",
        )
    return (
        edges.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) a", "greatest(new_a, new_b) b")
        .distinct()
    )


def build_identity_links(customers: DataFrame) -> DataFrame:
    """Return one row per customer record and identifier (`kind`, `value`) that can link it to another record."""
    identifiers = [
        ("id", non_blank("customer_id")),
        ("email", match_key("email")),
        *(
            ("phone", F.nullif(clean_phone(column), F.lit(PLACEHOLDER_PHONE)))
            for column in PHONE_COLUMNS
        ),
    ]
    links = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), value.alias("value"))
            for kind, value in identifiers
        )
    )
    return customers.select("customer_row", F.inline(links)).filter("value IS NOT NULL")


def build_identity_clusters(customers: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Return each customer record with its cluster's ID (lowest row), size, and whether any phone in it opted out.

    Records that share an identifier are linked to the first such record rather than pairwise, so the number of edges
    grows linearly with the number of records.
    """
    links = materialize_as_table(build_identity_links(customers))
    shared_identifiers = (
        links.groupBy("value", "kind")
        .agg(
            F.expr("min(customer_row) AS first_row"),
            F.expr("max(customer_row) AS last_row"),
        )
        .filter("first_row < last_row")
    )
    edges = lookup_join(
        links, shared_identifiers, ["value", "kind"], "inner"
    ).selectExpr("first_row AS a", "customer_row AS b")
    phones = links.filter("kind = 'phone'").selectExpr("customer_row", "value AS phone")
    opted_out = lookup_join(phones, opt_outs, ["phone"], "left_semi").selectExpr(
        "customer_row", "true AS opted_out"
    )

    members = materialize_as_table(
        customers.join(
            connected_components(edges).toDF("customer_row", "component"),
            "customer_row",
            "left",
        )
        .join(opted_out.distinct(), "customer_row", "left")
        .select("customer_row", "customer_id", "component", "opted_out")
    )
    clusters = (
        members.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.expr("min(customer_row) AS first_row"),
            F.expr("count(*) AS size"),
            F.expr("max(opted_out) AS any_out"),
        )
    )
    # Avoid null-key skew: unlinked records use their own row number as the join key, which matches no cluster.
    keyed_members = members.withColumn(
        "component", F.coalesce("component", "customer_row")
    )
    return lookup_join(keyed_members, clusters, ["component"]).selectExpr(
        "customer_row",
        "customer_id",
        "nvl(first_row, customer_row) AS cluster_id",
        "nvl(size, 1) AS cluster_size",
        "coalesce(any_out, opted_out, false) AS cluster_opted_out",
    )
