"""Cluster customers linked by shared SSNs, which may be mistyped, borrowed or fabricated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.operators.components import connected_components
from loanloom.operators.frames import aggregate
from loanloom.operators.joins import lookup_join
from loanloom.workspace import checkpoint


def identity_clusters(silver_attributes_df: DataFrame) -> DataFrame:
    """Return the cluster ID and size for each customer linked to others by a full SSN, directly or transitively.

    Each user of an SSN is linked only to its minimum customer ID, so the edge count grows linearly with the number of
    users and an unshared SSN adds no edges. The cluster ID is the minimum customer ID in the cluster.
    """
    valid_condition = (
        "customer_id IS NOT NULL AND length(ssn) = 9 AND ssn != '000000000'"
    )
    customer_ssns_df = (
        silver_attributes_df.filter(valid_condition)
        .select("customer_id", "ssn")
        .distinct()
    )
    owners_df = aggregate(customer_ssns_df, ["ssn"], {"owner": "min(customer_id)"})
    edges_df = checkpoint(
        lookup_join(
            customer_ssns_df, owners_df, ["ssn"], spread_by=["customer_id"], how="inner"
        )
    )

    components_df = connected_components(
        edges_df.selectExpr("customer_id AS node", "owner AS neighbour")
    )
    # Attribute each SSN to its owner so that it is counted only once in its cluster.
    ssn_counts_df = aggregate(
        edges_df.selectExpr("customer_id AS node", "owner"),
        ["node"],
        {"ssns": "count_if(node = owner)"},
    )
    members_df = checkpoint(components_df.join(ssn_counts_df, "node"))
    clusters_df = aggregate(
        members_df,
        ["component"],
        {
            "cluster_id": "min(node)",
            "cluster_size": "count(*)",
            "cluster_ssns": "sum(ssns)",
        },
    )
    return lookup_join(
        members_df, clusters_df, ["component"], spread_by=["node"], how="inner"
    ).selectExpr("node AS customer_id", "cluster_id", "cluster_size", "cluster_ssns")
