"""Partitioning of a spatial graph into connected, compact regions with balanced load.

A region's cost is its squared load plus a small dispersion penalty. Regions first grow by merging and are then refined
by moving border nodes. In each iteration, every region finds its best proposal through a join over the borders, and a
proposal is applied only if it is the best for both of its regions. As a result, the whole graph is updated in parallel,
no region takes part in two changes at once, and no task needs to hold more than one region.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
)

from blotter.operators.joins import lookup_join
from blotter.operators.ordered import OrderedGroups
from blotter.workspace import store

# Weight of dispersion relative to load imbalance, and the minimum cost reduction required to move a node.
_COMPACTNESS_WEIGHT = 0.05
_MIN_GAIN = 1e-3

# An overloaded region may have no neighbour with enough spare capacity. Early iterations therefore bias it to shed load
# anyway, preferring neighbours that border an underloaded region and can pass the load on.
_HEAVY, _PUSH, _PUSHING_PASSES = 1.2, 0.3, 20

# Whether every node in ``rest`` is reachable from its first node.
_REMAINDER_CONNECTED_SQL = """size(rest) = size(aggregate(rest, array(rest[0].node), (reached, step) ->
    filter(rest, other -> other.node = rest[0].node OR arrays_overlap(other.neighbours, reached)).node))"""


def build_balanced_regions(nodes: DataFrame, nodes_per_region: int) -> DataFrame:
    """Assign each ``node`` to a ``region``, identified by the region's smallest node ID.

    Each node has a ``load``, coordinates ``x``, ``y``, an array of ``neighbours`` and a ``territory``, which is its
    connected component. A territory gets one region per ``nodes_per_region`` nodes, rounded up.
    """
    state = store(
        _normalize_territories(nodes, nodes_per_region).withColumn(
            "region", col("node")
        ),
        "regions",
    )
    territories = OrderedGroups.of(state, "territory")
    while next_state := _apply_moves(state, _select_merges(state, territories)):
        state = next_state
    for iteration in itertools.count():
        if not (
            next_state := _apply_moves(state, _select_node_moves(state, iteration))
        ):
            return state.select(
                "node", F.min("node").over(Window.partitionBy("region")).alias("region")
            )
        state = next_state


def _normalize_territories(nodes: DataFrame, nodes_per_region: int) -> DataFrame:
    """Scale each territory so that its average region has a load of 1, and a dispersion of about 1 if it is circular."""
    territory_stats = nodes.groupBy("territory").agg(
        count("*").alias("nodes"),
        ceil(count("*") / nodes_per_region).alias("wanted"),
        F.sum("load").alias("total"),
        expr("nullif(sqrt((var_pop(x) + var_pop(y)) * count(*)), 0) AS width"),
    )
    coordinate_exprs = (
        f"coalesce({axis} * wanted / width, 0) AS {axis}" for axis in "xy"
    )
    load_sql = "wanted * coalesce(try_divide(load, total), 1 / nodes) AS load"
    nodes_with_stats = lookup_join(nodes, territory_stats, ["territory"])
    return nodes_with_stats.selectExpr(
        "node", "territory", "wanted", "neighbours", load_sql, *coordinate_exprs
    )


def _find_border_nodes(state: DataFrame) -> DataFrame:
    """Return one row per node and neighbour in another region, with stats for their regions in ``home`` and ``next``."""
    region_window = Window.partitionBy("region")
    aggregates = {
        "size": count("*"),
        "load": F.sum("load"),
        "x": avg("x"),
        "y": avg("y"),
    }
    region_stats = struct(
        col("region").alias("id"),
        *(agg.over(region_window).alias(name) for name, agg in aggregates.items()),
    )
    nodes = state.withColumns(
        {
            "home": region_stats,
            "members": collect_list(struct("node", "neighbours")).over(region_window),
        }
    )
    neighbour_regions = nodes.selectExpr("node AS neighbour", "home AS next")
    return (
        nodes.withColumn("neighbour", explode("neighbours"))
        .join(neighbour_regions, "neighbour")
        .where("home.id != next.id")
    )


def _select_merges(state: DataFrame, territories: OrderedGroups) -> DataFrame:
    """Select the lowest-cost merges of a ``region`` into a ``target``, limited by each territory's surplus of regions."""
    dispersion_sql = "home.size * next.size / (home.size + next.size) * (pow(home.x - next.x, 2) + pow(home.y - next.y, 2))"
    fields_sql = (
        "least(home.id, next.id) AS target, greatest(home.id, next.id) AS region"
    )
    proposal = _proposal_sql(
        f"2 * home.load * next.load + {_COMPACTNESS_WEIGHT} * {dispersion_sql}",
        fields_sql,
    )
    best_proposals = (
        _find_border_nodes(state)
        .groupBy("territory", "wanted", "region")
        .agg(expr(f"min({proposal}) AS offer"))
    )
    ranked = territories.with_running_totals(
        best_proposals, ["offer", "region"], rank=lit(1)
    )
    ranked = territories.with_running_totals(
        ranked, [desc("rank")], rank_from_last=lit(1)
    )
    surplus_sql = "(rank + rank_from_last - 1 - wanted)"
    return _filter_mutual_proposals(
        ranked.where(f"{surplus_sql} > 0 AND rank <= greatest(2, 1.5 * {surplus_sql})")
    )


def _select_node_moves(state: DataFrame, iteration: int) -> DataFrame:
    """Select this iteration's moves of a ``node`` to a ``target`` that reduce cost and keep the source region connected."""
    imbalance_sql = "next.load + load - home.load"
    if iteration < _PUSHING_PASSES:
        lookahead_sql = "min(home.load) OVER (PARTITION BY next.id) - min(next.load) OVER (PARTITION BY home.id)"
        jitter_sql = (
            f"{_PUSH} * pmod(xxhash64(node, next.id, {iteration}), 1000) / 1000"
        )
        imbalance_sql += f" + if(home.load > {_HEAVY}, {_PUSH} * ({lookahead_sql} - {jitter_sql}), 0)"
    dispersion_sql = " - ".join(
        f"try_divide({region}.size, {region}.size {size_delta}) * (pow(x - {region}.x, 2) + pow(y - {region}.y, 2))"
        for region, size_delta in (("next", "+ 1"), ("home", "- 1"))
    )
    scored_moves = _find_border_nodes(state).selectExpr(
        "*",
        f"2 * load * ({imbalance_sql}) + {_COMPACTNESS_WEIGHT} * ({dispersion_sql}) AS change",
    )
    improving_moves = scored_moves.where(col("change") < -_MIN_GAIN)
    candidates = improving_moves.selectExpr(
        "*", "filter(members, other -> other.node != node) AS rest"
    )
    proposals = candidates.where(
        f"if(home.size > 1, {_REMAINDER_CONNECTED_SQL}, false)"
    ).selectExpr(
        "explode(array(home.id, next.id)) AS party",
        f"{_proposal_sql('change', 'next.id AS target, node')} AS offer",
    )
    return _filter_mutual_proposals(
        proposals.groupBy("party").agg(F.min("offer").alias("offer"))
    )


def _proposal_sql(cost_sql: str, fields_sql: str) -> str:
    """Return SQL for a proposal struct that sorts by cost. A hash tiebreaker spreads equal-cost changes over the graph."""
    return f"struct(round({cost_sql}, 6) AS cost, xxhash64(struct({fields_sql})) AS draw, struct({fields_sql}) AS terms)"


def _filter_mutual_proposals(best_proposals: DataFrame) -> DataFrame:
    return (
        best_proposals.groupBy("offer.terms")
        .count()
        .where("count = 2")
        .select("terms.*")
    )


def _apply_moves(state: DataFrame, moves: DataFrame) -> DataFrame | None:
    """Return the state with the nodes or regions in ``moves`` reassigned to their ``target``, or ``None`` if there are none."""
    joined = state.join(moves, moves.drop("target").columns, "left")
    next_state = store(
        joined.withColumn("region", coalesce("target", "region")), "regions"
    )
    return (
        None
        if next_state.where("target IS NOT NULL").isEmpty()
        else next_state.drop("target")
    )
