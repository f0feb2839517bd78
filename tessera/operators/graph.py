"""Property-graph operators built from DataFrame joins.

A graph is a pair of DataFrames: vertices with an ``id`` column and edges with ``src`` and
``dst`` columns plus any attributes. Parallel edges and loops are kept. Motif queries are
expressed as equi-joins on the shared vertex (and on an entity such as a bike when the
motif requires it), so Spark hash-partitions them and never forms a Cartesian product.
Before a multi-way join, edges are reduced to what the query needs (distinct pairs, or the
best edge per key) so the join grows with distinct routes, not with raw edge counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import epoch_seconds
from tessera.functions.geo import planar_km
from tessera.operators.sequences import next_in_sequence
from tessera.session import materialize

# Share of the edges, lightest first, that is searched for a light cycle before any other edge.
LIGHT_SHARE = 0.1


@dataclass
class Graph:
    vertices: DataFrame
    edges: DataFrame


def build_graph(vertices: DataFrame, edges: DataFrame, vid: str, src: str, dst: str) -> Graph:
    """Vertices keyed by ``vid`` (as ``id``); edges keep every column and gain ``src`` and ``dst``."""
    v = vertices.withColumn("id", F.col(f"`{vid}`"))
    e = edges.withColumn("src", F.col(f"`{src}`")).withColumn("dst", F.col(f"`{dst}`"))
    return Graph(v, e)


def graph_summary(g: Graph) -> DataFrame:
    """One row with vertex_count and edge_count, from one pass over each side."""
    counted = g.vertices.select(F.lit(1).alias("v"), F.lit(0).alias("e")).unionByName(
        g.edges.select(F.lit(0).alias("v"), F.lit(1).alias("e"))
    )
    return counted.agg(F.sum("v").cast("bigint").alias("vertex_count"), F.sum("e").cast("bigint").alias("edge_count"))


def route_counts(g: Graph, name: str = "trip_count") -> DataFrame:
    """Edges per ordered (src, dst) pair, busiest first."""
    return g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc(), "src", "dst")


def incident_edges(g: Graph, vertex: str) -> DataFrame:
    """Edges that start or end at ``vertex``."""
    return g.edges.filter((F.col("src") == vertex) | (F.col("dst") == vertex))


def incident_route_counts(g: Graph, vertex: str, name: str = "trip_count") -> DataFrame:
    """Route counts among edges touching ``vertex``."""
    return incident_edges(g, vertex).groupBy("src", "dst").agg(F.count(F.lit(1)).alias(name))


def never_reached_from(g: Graph, vertex: str) -> DataFrame:
    """Vertex ids that are not the destination of any edge leaving ``vertex``."""
    reached = g.edges.filter(F.col("src") == vertex).select(F.col("dst").alias("id"))
    return g.vertices.select("id").join(reached, "id", "left_anti").distinct()


def in_degrees(g: Graph) -> DataFrame:
    """Incoming edges per non-null destination; the first row is the busiest (ties by id)."""
    return (
        g.edges.filter(F.col("dst").isNotNull())
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
        .orderBy(F.col("in_degree").desc(), "id")
    )


def longest_edge(g: Graph, weight: str, tiebreak: str) -> DataFrame:
    """The edge with the largest non-null ``weight``; ties to the smallest ``tiebreak``."""
    return g.edges.filter(F.col(weight).isNotNull()).orderBy(F.col(weight).desc(), F.col(tiebreak)).limit(1)


def vertex_edges(g: Graph) -> DataFrame:
    """Edges whose both ends are vertex ids (semi-joins against the vertex table)."""
    ids = g.vertices.select("id").distinct()
    return g.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )


def distinct_pairs(g: Graph) -> DataFrame:
    """Distinct (src, dst) pairs between vertices."""
    return vertex_edges(g).select("src", "dst").distinct()


def match_paths(g: Graph, hops: int, closed: bool = False, on: tuple[str, ...] = ()) -> DataFrame:
    """Chains e1 -> e2 -> ... of ``hops`` edges between vertices, optionally closed into a cycle.

    Each element is a struct column (``e1``, ``e2``, ...) of its edge; consecutive edges share
    a vertex and every column in ``on`` (for example a bike id). Elements may repeat, as in a
    motif match.
    """
    edges = vertex_edges(g)
    cols = edges.columns
    parts = [edges.select(F.struct(*cols).alias(f"e{i + 1}")) for i in range(hops)]
    out = parts[0]
    for i in range(1, hops):
        prev, cur = f"e{i}", f"e{i + 1}"
        cond = F.col(f"{prev}.dst") == F.col(f"{cur}.src")
        for k in on:
            cond = cond & (F.col(f"{prev}.{k}") == F.col(f"{cur}.{k}"))
        out = out.join(parts[i], cond)
    if closed:
        out = out.filter(F.col(f"e{hops}.dst") == F.col("e1.src"))
    return out


def shortest_entity_cycle(g: Graph, entity: str, weight: str, trip_id: str) -> DataFrame:
    """The three-edge cycle a->b->c->a by one entity with the least total weight.

    Edges may repeat, so one loop can fill all three places. For the minimum only the best
    edge of each (entity, src, dst) matters: its smallest weight, and the smallest id among
    edges of that weight. The three-way join therefore runs over one row per entity route,
    not over raw edges, and stays exact, ties included.
    """
    edges = vertex_edges(g).filter(F.col(weight).isNotNull())
    best = edges.groupBy(entity, "src", "dst").agg(
        F.min(F.struct(F.col(weight).cast("bigint").alias("w"), F.col(trip_id).alias("t"))).alias("b")
    )
    e1 = best.select(F.col(entity).alias("k"), F.col("src").alias("a"), F.col("dst").alias("b_"), F.col("b.w").alias("w1"), F.col("b.t").alias("t1"))
    e2 = best.select(F.col(entity).alias("k"), F.col("src").alias("b_"), F.col("dst").alias("c"), F.col("b.w").alias("w2"), F.col("b.t").alias("t2"))
    e3 = best.select(F.col(entity).alias("k"), F.col("src").alias("c"), F.col("dst").alias("a"), F.col("b.w").alias("w3"), F.col("b.t").alias("t3"))
    cycles = e1.join(e2, ["k", "b_"]).join(e3, ["k", "c", "a"])
    return _best_cycle(cycles, entity)


def shortest_strict_entity_cycle(g: Graph, entity: str, weight: str, trip_id: str, start: str, fmt: str) -> DataFrame:
    """As :func:`shortest_entity_cycle`, with three different edges whose start times strictly increase.

    The lightest edges are searched first. A cycle with any other edge weighs more than the heaviest of them and twice the
    lightest edge of all, so a cycle up to that weight is the answer. A heavier one still tells how heavy an edge of the
    answer can be, and only edges up to that weight are searched then; all edges are if the first ones hold no cycle.
    """
    edges = (
        vertex_edges(g)
        .filter(F.col(weight).isNotNull())
        .withColumn("s", epoch_seconds(F.col(start), fmt))
        .filter(F.col("s").isNotNull())
        .select(F.col(entity).alias("k"), "src", "dst", "s", F.col(weight).cast("bigint").alias("w"), F.col(trip_id).alias("t"))
    )
    weights = g.edges.select(F.col(weight).cast("bigint").alias("w"))
    least, light = weights.agg(F.min("w"), F.percentile_approx("w", LIGHT_SHARE)).first()
    cycle = _strict_cycle(edges.filter(F.col("w") <= F.lit(light)), entity)
    found = cycle.first()
    if found is None:
        return _strict_cycle(edges, entity)
    if found.total_duration <= light + 2 * least:
        return edges.sparkSession.createDataFrame([found], cycle.schema)
    return _strict_cycle(edges.filter(F.col("w") <= found.total_duration - 2 * least), entity)


def _strict_cycle(edges: DataFrame, entity: str) -> DataFrame:
    """The lightest cycle of three ``edges`` in strictly increasing time.

    For a middle edge e2 (b->c at time s2) and a closing vertex a, the best first edge is the
    lightest a->b edge of the entity starting before s2, and the best last edge the lightest
    c->a edge starting after s2. Both are running minima over time-ordered edges of one
    (entity, src, dst) route, taken with windows, so the plan grows with the number of edges
    times the number of routes into b, never with all triples of an entity's edges.
    """
    edges = materialize(edges, edges.sparkSession, "cycle-edges")
    routes = edges.select("k", "src", "dst").distinct()
    # Middle edges e2 = b->c, paired with every a that has an a->b route and a c->a route.
    mids = edges.filter(F.col("t").isNotNull()).select(
        "k", F.col("src").alias("b_"), F.col("dst").alias("c"), F.col("s").alias("s2"), F.col("w").alias("w2"), F.col("t").alias("t2")
    )
    into_b = routes.select("k", F.col("src").alias("a"), F.col("dst").alias("b_"))
    from_c = routes.select("k", F.col("src").alias("c"), F.col("dst").alias("a"))
    cycles = mids.join(into_b, ["k", "b_"]).join(from_c, ["k", "c", "a"])
    cycles = _add_lightest(cycles, edges, "a", "b_", "1", F.col("s2"))
    cycles = _add_lightest(cycles, edges, "c", "a", "3", F.col("s2").desc())
    return _best_cycle(cycles, entity)


def _add_lightest(cycles: DataFrame, edges: DataFrame, src: str, dst: str, place: str, order: Column) -> DataFrame:
    """Adds weight and id of the lightest edge on the route ``src`` -> ``dst`` that comes before ``s2`` in ``order``.

    Edges and cycles of one route are unioned and put in order; each cycle reads a running minimum of (weight, id).
    Cycles without such an edge are left out.
    """
    e = edges.select("k", F.col("src").alias(src), F.col("dst").alias(dst), F.col("s").alias("s2"), F.struct("w", "t").alias("edge"))
    # At equal times a cycle sorts before the edges, so in either direction an edge starting
    # at the middle edge's own time is never counted: the time order is strict.
    route = Window.partitionBy("k", src, dst).orderBy(order, F.col("edge").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    both = cycles.unionByName(e, allowMissingColumns=True).withColumn("best", F.min("edge").over(route))
    return both.filter(F.col("edge").isNull() & F.col("best").isNotNull()).select(
        *cycles.columns, F.col("best.w").alias(f"w{place}"), F.col("best.t").alias(f"t{place}")
    )


def _best_cycle(cycles: DataFrame, entity: str) -> DataFrame:
    total = (F.col("w1") + F.col("w2") + F.col("w3")).cast("bigint")
    return (
        cycles.select(
            F.col("a").alias("station_a"), F.col("b_").alias("station_b"), F.col("c").alias("station_c"),
            F.col("k").alias(entity), total.alias("total_duration"),
            F.col("t1").cast("bigint").alias("trip_1"), F.col("t2").cast("bigint").alias("trip_2"), F.col("t3").cast("bigint").alias("trip_3"),
        )
        .orderBy("total_duration", "trip_1", "trip_2", "trip_3")
        .limit(1)
    )


def far_moves(g: Graph, vertex_city: str, lat: str, lon: str, min_km: float) -> DataFrame:
    """Edges whose two ends are vertices in different cities more than ``min_km`` apart."""
    v = g.vertices.select("id", F.col(f"`{vertex_city}`").alias("city"), F.col(f"`{lat}`").alias("lat"), F.col(f"`{lon}`").alias("lon"))
    vb = v.select(*[F.col(x).alias(f"{x}_b") for x in v.columns])
    vc = v.select(*[F.col(x).alias(f"{x}_c") for x in v.columns])
    e = g.edges.join(vb, F.col("src") == F.col("id_b")).join(vc, F.col("dst") == F.col("id_c"))
    far = (F.col("city_b") != F.col("city_c")) & (planar_km(F.col("lat_b"), F.col("lon_b"), F.col("lat_c"), F.col("lon_c")) > min_km)
    return e.filter(far)


def suspicious_moves(g: Graph, entity: str, trip_id: str, start: str, end: str, fmt: str,
                     vertex_city: str, lat: str, lon: str, max_gap_s: int = 120, min_km: float = 10.0) -> DataFrame:
    """Pairs e1: a->b, e2: b->c by one entity where e2 starts at most ``max_gap_s`` after e1 ends
    (no lower bound) and b, c lie in different cities over ``min_km`` apart.

    The rare second legs are found first (a join with the small vertex table), then joined to
    first legs on (entity, b), so the pair join only touches far moves.
    """
    second = far_moves(g, vertex_city, lat, lon, min_km).select(
        F.col(entity).alias("k"), F.col("src").alias("b"), F.col("dst").alias("c"),
        F.col(trip_id).alias("second_trip_id"), epoch_seconds(F.col(start), fmt).alias("s2"),
        F.col("city_b").alias("city_1"), F.col("city_c").alias("city_2"),
    ).filter(F.col("s2").isNotNull())
    first = vertex_edges(g).select(
        F.col(entity).alias("k"), F.col("dst").alias("b"), F.col(trip_id).alias("first_trip_id"),
        epoch_seconds(F.col(end), fmt).alias("e1"),
    ).filter(F.col("e1").isNotNull())
    pairs = first.join(second, ["k", "b"]).filter(F.col("s2") - F.col("e1") <= max_gap_s)
    return pairs.select(
        "first_trip_id", "second_trip_id", F.col("k").alias(entity), F.col("b").alias("start_station"),
        F.col("c").alias("end_station"), "city_1", "city_2",
    )


def strict_suspicious_moves(g: Graph, entity: str, trip_id: str, start: str, end: str, fmt: str,
                            vertex_city: str, lat: str, lon: str, max_gap_s: int = 120, min_km: float = 10.0) -> DataFrame:
    """Consecutive edges of one entity (by start time, then id) where the next starts 0 to
    ``max_gap_s`` seconds after the previous ends, from b to a far vertex c in another city."""
    timed = g.edges.withColumn("s", epoch_seconds(F.col(start), fmt)).filter(F.col("s").isNotNull())
    timed = timed.select(entity, trip_id, "s", "src", "dst", epoch_seconds(F.col(end), fmt).alias("e1"))
    linked = next_in_sequence(timed, entity, "s", trip_id, ["src", "dst"])
    pairs = linked.select(
        F.col(entity).alias("k"), F.col(trip_id).alias("first_trip_id"), F.col("dst").alias("b"), "e1",
        F.col(f"next_{trip_id}").alias("second_trip_id"), F.col("next_src").alias("b2"),
        F.col("next_dst").alias("c"), F.col("next_s").alias("s2"),
    ).filter(F.col("second_trip_id").isNotNull() & (F.col("b") == F.col("b2")))
    v = g.vertices.select("id", F.col(f"`{vertex_city}`").alias("city"), F.col(f"`{lat}`").alias("lat"), F.col(f"`{lon}`").alias("lon"))
    vb = v.select(*[F.col(x).alias(f"{x}_b") for x in v.columns])
    vc = v.select(*[F.col(x).alias(f"{x}_c") for x in v.columns])
    gap = F.col("s2") - F.col("e1")
    out = (
        pairs.filter(gap.between(0, max_gap_s))
        .join(vb, F.col("b") == F.col("id_b"))
        .join(vc, F.col("c") == F.col("id_c"))
        .filter((F.col("city_b") != F.col("city_c")) & (planar_km(F.col("lat_b"), F.col("lon_b"), F.col("lat_c"), F.col("lon_c")) > min_km))
    )
    return out.select(
        "first_trip_id", "second_trip_id", F.col("k").alias(entity), F.col("b").alias("start_station"),
        F.col("c").alias("end_station"), F.col("city_b").alias("city_1"), F.col("city_c").alias("city_2"),
    )


def successive_paths(g: Graph, entity: str, edge_id: str, start: str, fmt: str, weight: str, vertex_city: str) -> DataFrame:
    """Paths of two or three edges that one entity took in direct succession, each starting where the last one ended.

    Edges without a readable ``start`` are left out before edges are put in order; ties go by ``edge_id``. Every vertex on
    a path must exist. Gives the first edge's id, ``hops``, the entity, and arrays of edge ids, weights (nulls kept),
    vertices and their cities; ``closed`` tells that the path ends where it began.
    """
    cities = g.vertices.groupBy("id").agg(F.min(F.col(f"`{vertex_city}`")).alias("city"))
    timed = g.edges.withColumn("s", epoch_seconds(F.col(start), fmt)).filter(F.col("s").isNotNull())
    timed = timed.select(F.col(entity).alias("k"), F.col(edge_id).alias("e"), "s", "src", "dst", F.col(weight).alias("w"))
    two = next_in_sequence(timed, "k", "s", "e", ["src", "dst", "w"]).filter(F.col("dst") == F.col("next_src"))
    for vertex in ("src", "dst", "next_dst"):
        two = two.join(cities.select(F.col("id").alias(vertex), F.col("city").alias(f"city_{vertex}")), vertex)
    two = two.select(
        "k", F.array("e", "next_e").alias("edges"), F.array("w", "next_w").alias("weights"),
        F.array("src", "dst", "next_dst").alias("vertices"), F.array("city_src", "city_dst", "city_next_dst").alias("cities"),
    )
    # A path of three is two paths of two that share their middle edge. Both sides grow with the edges, so neither may be broadcast.
    last = two.select(F.col("edges")[0].alias("shared"), *(F.element_at(c, -1).alias(f"last_{c}") for c in ("edges", "weights", "vertices", "cities")))
    three = two.join(last.hint("merge"), F.col("edges")[1] == F.col("shared")).select(
        "k", *(F.array_append(c, F.col(f"last_{c}")).alias(c) for c in ("edges", "weights", "vertices", "cities"))
    )
    return two.union(three).select(
        F.col("edges")[0].alias(f"first_{edge_id}"), F.size("edges").alias("hops"), F.col("k").alias(entity), "edges", "weights",
        "vertices", "cities", (F.col("vertices")[0] == F.element_at("vertices", -1)).alias("closed"),
    )


def directed_triangles(g: Graph, both_ways: bool = False) -> DataFrame:
    """Distinct vertex triples (a, b, c) with edges a->b, b->c and c->a.

    By default a < b < c, which lists only cycles running in that direction; with
    ``both_ways`` the condition is a < b, a < c, b != c, so every directed 3-cycle of
    distinct vertices appears once, rotated to start at its smallest vertex.
    """
    pairs = distinct_pairs(g).filter(F.col("src") != F.col("dst"))
    ab = pairs.select(F.col("src").alias("a"), F.col("dst").alias("b")).filter(F.col("a") < F.col("b"))
    bc = pairs.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    ca = pairs.select(F.col("src").alias("c"), F.col("dst").alias("a"))
    paths = ab.join(bc, "b")
    paths = paths.filter(F.col("a") < F.col("c")) if both_ways else paths.filter(F.col("b") < F.col("c"))
    tri = paths.join(ca, ["c", "a"], "left_semi")
    return tri.select(F.col("a").alias("station_a"), F.col("b").alias("station_b"), F.col("c").alias("station_c")).distinct()


def two_hop_paths(g: Graph, start: str) -> DataFrame:
    """Distinct (start, intermediate, end) vertex triples reachable in two edges from ``start``."""
    pairs = distinct_pairs(g)
    first = pairs.filter(F.col("src") == start).select(F.col("src").alias("start"), F.col("dst").alias("intermediate"))
    second = pairs.select(F.col("src").alias("intermediate"), F.col("dst").alias("end"))
    return first.join(second, "intermediate").select("start", "intermediate", "end").distinct()


def incident_subgraph(g: Graph, vertex: str) -> Graph:
    """Edges touching ``vertex`` and the vertices they touch, each with its number of touching edges."""
    edges = incident_edges(g, vertex)
    touched = (
        edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id"))
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("edge_count"))
    )
    return Graph(g.vertices.join(touched, "id"), edges)

