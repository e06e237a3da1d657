"""Graph-based risk analysis over ownership, guarantee and renewal relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    struct,
    when,
)

from tenorbook.functions.columns import explode_rows
from tenorbook.functions.numbers import TOTAL_TYPE, null_to_zero, sum_or_zero
from tenorbook.functions.terms import has_status
from tenorbook.operators.exposure import compute_active_exposure
from tenorbook.operators.graph import (
    connected_components,
    resolve_ancestry,
    nearest_origins,
    subtree_totals,
)
from tenorbook.operators.skew import lookup_join
from tenorbook.sources.workspace import materialise

OWNER, GUARANTOR = "OWNER", "GUARANTOR"


def _edges(links: DataFrame, customers: DataFrame, *link_types: str) -> DataFrame:
    """Build ``source`` to ``target`` edges for the given link types, excluding self-loops and unknown customers."""
    filtered_links = links.filter(
        col("link_type").isin(*link_types)
        & (col("customer_id") != col("linked_customer_id"))
    )
    edges = valid_edges = filtered_links.select(
        "link_id", "customer_id", "linked_customer_id"
    ).toDF("link_id", "source", "target")
    for endpoint in ("source", "target"):
        valid_edges = lookup_join(
            valid_edges,
            customers.select("customer_id").toDF(endpoint),
            [endpoint],
            "left_semi",
            sample_from=edges,
        )
    return valid_edges


def _own_exposure(customers: DataFrame, agreements: DataFrame) -> DataFrame:
    joined = customers.select("customer_id").join(
        compute_active_exposure(agreements), "customer_id", "left"
    )
    return joined.select(
        "customer_id",
        null_to_zero("total_exposure").cast(TOTAL_TYPE).alias("own_exposure"),
    )


def connected_group_exposure(
    customers: DataFrame, links: DataFrame, agreements: DataFrame
) -> DataFrame:
    """Sum active EUR exposure over each customer's connected component of ownership and guarantee links.

    Links are undirected. The group id is its lowest customer id, and an unlinked customer forms its own group.
    """
    components = connected_components(_edges(links, customers, OWNER, GUARANTOR)).toDF(
        "customer_id", "component"
    )
    members = materialise(
        _own_exposure(customers, agreements)
        .join(components, "customer_id", "left")
        .withColumn("component", coalesce("component", "customer_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        sum_or_zero("own_exposure").alias("group_exposure"),
    )
    return lookup_join(members, groups, ["component"]).select(
        "customer_id", "group_id", "group_size", "own_exposure", "group_exposure"
    )


def ultimate_owner_exposure(
    customers: DataFrame, links: DataFrame, agreements: DataFrame
) -> DataFrame:
    """Resolve each customer's ultimate owner and sum active EUR exposure over the customer and its descendants.

    Only a customer's latest ownership link is used. Owner, depth and tree exposure are null for customers in
    or below an ownership cycle.
    """
    owners = (
        _edges(links, customers, OWNER)
        .groupBy(col("source").alias("node"))
        .agg(max_by("target", "link_id").alias("parent"))
    )
    ancestry = resolve_ancestry(owners)
    ultimate_owners = ancestry.roots.select(
        col("node").alias("customer_id"), struct("root", "steps").alias("owner")
    )
    self_as_root = struct(col("customer_id").alias("root"), lit(0).alias("steps"))
    hierarchy = materialise(
        _own_exposure(customers, agreements)
        .join(ultimate_owners, "customer_id", "left")
        .withColumn("owner", coalesce("owner", self_as_root))
        .select("customer_id", "owner.*", "own_exposure")
        .toDF("customer_id", "ultimate_owner_id", "depth", "own_exposure")
    )
    weights = (
        hierarchy.filter(isnotnull("depth"))
        .select("customer_id", "own_exposure")
        .toDF("node", "weight")
    )
    return hierarchy.join(
        subtree_totals(weights, ancestry).toDF("customer_id", "tree_exposure"),
        "customer_id",
        "left",
    )


def guarantee_contagion(
    customers: DataFrame, links: DataFrame, agreements: DataFrame
) -> DataFrame:
    """Return defaulters and their direct or transitive guarantors, each with the nearest defaulter and hop count."""
    defaulters = (
        agreements.filter(has_status("defaulted"))
        .select("customer_id")
        .distinct()
        .join(customers.select("customer_id"), "customer_id")
    )
    reachable = nearest_origins(
        _edges(links, customers, GUARANTOR), defaulters.toDF("node")
    )
    return reachable.toDF("customer_id", "hops", "source_customer_id")


def renewal_chains(agreements: DataFrame, max_gap_days: int = 31) -> DataFrame:
    """Link each agreement to the one it appears to renew, and trace the chain back to its first agreement.

    The predecessor is the latest-ending agreement with the same customer and asset type that ended on or at most
    ``max_gap_days`` before the start date. A window over one row per date finds it without a pairwise self-join.
    """
    keys = ["customer_id", "asset_type"]
    start = col("start_date")
    end = col("end_date")
    agreement_id = col("agreement_id")
    valid_agreements = (
        agreements.dropna(subset=keys)
        .filter(end > start)
        .select(agreement_id, *keys, start, end)
    )
    timeline = (
        valid_agreements.select(
            *keys,
            explode_rows(
                {"day": start, "ending_id": lit(None)},
                {"day": end, "ending_id": agreement_id},
            ),
        )
        .groupBy(*keys, "day")
        .agg(
            F.min("ending_id").alias("ending_id"),
            bool_or(isnull("ending_id")).alias("has_start"),
        )
    )
    end_event = when(isnotnull("ending_id"), struct("day", "ending_id"))
    renewal_dates = (
        timeline.withColumn(
            "ended",
            last(end_event, ignorenulls=True).over(
                Window.partitionBy(*keys).orderBy("day")
            ),
        )
        .filter(col("has_start") & (datediff("day", "ended.day") <= max_gap_days))
        .select(
            *keys,
            col("day").alias("start_date"),
            col("ended.ending_id").alias("previous_id"),
        )
    )
    linked = materialise(
        lookup_join(
            valid_agreements, renewal_dates, [*keys, "start_date"], "left"
        ).select(agreement_id, start, "previous_id")
    )
    roots = linked.filter(isnull("previous_id")).select(
        agreement_id,
        "previous_id",
        agreement_id.alias("first_id"),
        start.alias("first_start_date"),
        lit(0).alias("renewal_no"),
    )
    renewals = linked.filter(isnotnull("previous_id")).select(
        agreement_id, "previous_id"
    )
    with_root_id = resolve_ancestry(renewals.toDF("node", "parent")).roots.toDF(
        "agreement_id", "first_id", "renewal_no"
    )
    with_root_date = lookup_join(
        with_root_id, roots.select("first_id", "first_start_date"), ["first_id"]
    )
    return roots.unionByName(renewals.join(with_root_date, "agreement_id"))
