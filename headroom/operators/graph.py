"""Connected components and shortest paths via iterative joins, saving each iteration as a table."""

from pyspark.sql import DataFrame

from headroom.cluster import materialize, save_step
from headroom.operators.frames import project, union_by_name, aggregate_by
from headroom.operators.joins import lookup_join


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a `leader` within two hops, such that neighbours tend to share one.

    A node's parent is its neighbour with the lowest hash. Its leader is whichever of its parent
    and grandparent hashes lower, which contracts a star in one iteration. Hashes vary with
    `seed`, so no ordering of ids causes slow convergence on a chain.
    """
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    parents = aggregate_by(
        symmetric_edges, ["node"], parent=f"min_by(other, xxhash64(other, {seed}))"
    )
    ancestors = lookup_join(parents, parents.toDF("parent", "grandparent"), ["parent"])
    parent_has_lower_hash = f"xxhash64(parent, {seed}) < xxhash64(grandparent, {seed})"
    return project(
        ancestors, "node", leader=f"if({parent_has_lower_hash}, parent, grandparent)"
    )


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loop_edges = edges.filter(f"{src_col} != {dst_col}")
    return non_loop_edges.selectExpr(
        f"least({src_col}, {dst_col}) a", f"greatest({src_col}, {dst_col}) b"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected `node` and its `component` label for two-column undirected `edges`.

    The label is an arbitrary node in the component. Each iteration contracts nodes into their
    leaders, shrinking the graph by a constant factor on average. The iteration count is
    logarithmic even for a single long chain, and the total cost is a few passes over the edges.
    """
    edges = save_step(_normalize_edges(edges.toDF("one", "other"), "one", "other"))
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize(_assign_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint], "inner"
            )
        edges = save_step(_normalize_edges(edges, "leader_a", "leader_b"))

    labels = leader_mappings.pop() if leader_mappings else edges
    for leaders in reversed(leader_mappings):
        labelled_nodes = lookup_join(
            leaders, labels.toDF("leader", "label"), ["leader"]
        )
        labels = labelled_nodes.selectExpr("node", "coalesce(label, leader) AS leader")
    return labels.toDF("node", "component")


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `origin` (smallest on ties) and its `hops`.

    `edges` has a source and a target column; `origins` has one column. Each iteration propagates
    the shortest known paths along all edges until none improves. It also shortcuts edges past
    sources with an in-degree of at most two (pointer jumping), doubling their reach. Trees,
    ladders and one- or two-way chains therefore converge in logarithmically many iterations,
    and no graph needs more than a breadth-first search would.
    """
    # The state table holds both paths (rows with a null source) and each node's incoming edges.
    state = union_by_name(
        [
            project(origins.toDF("node"), "node", hops="0L", origin="node"),
            project(edges.toDF("source", "node"), "source", "node", hops="1L"),
        ]
    )
    while True:
        state = save_step(_extend_paths(state))
        paths = state.filter("source IS NULL")
        if paths.filter("is_new").isEmpty():
            return paths.select("node", "hops", "origin")


def _extend_paths(state: DataFrame) -> DataFrame:
    """Run one iteration: relax every edge and shortcut past its source where possible."""
    sources = aggregate_by(
        state,
        ["node"],
        route_hops="min(hops) FILTER (WHERE source IS NULL)",
        route_origin="min(origin)",
        ways_in="count(source)",
        way_1="min((source, hops)) FILTER (WHERE source IS NOT NULL)",
        way_2="max((source, hops)) FILTER (WHERE source IS NOT NULL)",
    ).withColumnRenamed("node", "source")

    # Candidate rows are (source, hops, origin); those with null hops are filtered out. An edge
    # whose source has no incoming edges therefore propagates its final path and is dropped.
    extended_path = "NULL, hops + route_hops, route_origin"
    retained_edge = "source, if(ways_in > 2, hops, NULL), NULL"
    shortcut_edges = (
        f"way_{n}.source, if(ways_in <= 2, hops + way_{n}.hops, NULL), NULL"
        for n in (1, 2)
    )
    candidates_expr = f"stack(4, {extended_path}, {retained_edge}, {', '.join(shortcut_edges)}) AS (source, hops, origin)"
    candidates = (
        lookup_join(state, sources, ["source"], "inner")
        .selectExpr("node", candidates_expr, "true AS is_new")
        .filter("hops IS NOT NULL AND NOT source <=> node")
    )
    known_paths = project(
        state.filter("source IS NULL"), "node", "hops", "origin", is_new="false"
    )
    shortest = aggregate_by(
        union_by_name([candidates, known_paths]),
        ["node", "source"],
        best="min((hops, origin, is_new))",
    )
    return shortest.select("node", "source", "best.*")
