"""Trip-graph jobs against DuckDB at sf0.01, and motif edge cases on a hand-made graph."""

import itertools
import random

import pytest
from pyspark.sql import Row

from tessera.operators import graph as gr
from tessera.plans import trips as tp
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (tp.trip_graph_summary, tp.TRIP_GRAPH_SUMMARY_SQL),
    (tp.route_trip_counts, tp.ROUTE_TRIP_COUNTS_SQL),
    (tp.station_route_counts, tp.STATION_ROUTE_COUNTS_SQL),
    (tp.stations_not_reached, tp.STATIONS_NOT_REACHED_SQL),
    (tp.station_in_degrees, tp.STATION_IN_DEGREES_SQL),
    (tp.longest_trip, tp.LONGEST_TRIP_SQL),
    (tp.trip_sample, tp.TRIP_SAMPLE_SQL),
    (tp.shortest_bike_cycle, tp.SHORTEST_BIKE_CYCLE_SQL),
    (tp.shortest_strict_bike_cycle, tp.SHORTEST_STRICT_BIKE_CYCLE_SQL),
    (tp.suspicious_bike_moves, tp.SUSPICIOUS_BIKE_MOVES_SQL),
    (tp.strict_suspicious_bike_moves, tp.STRICT_SUSPICIOUS_BIKE_MOVES_SQL),
    (tp.station_subgraph, tp.STATION_SUBGRAPH_SQL),
    (tp.directed_triangles, tp.DIRECTED_TRIANGLES_SQL),
    (tp.directed_triangles_both_ways, tp.DIRECTED_TRIANGLES_BOTH_WAYS_SQL),
    (tp.two_hop_paths, tp.TWO_HOP_PATHS_SQL),
    (tp.bike_trip_paths, tp.BIKE_TRIP_PATHS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)


@pytest.fixture(scope="module")
def small_graph(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("graph")
    stations = [
        Row(station_id=1, name="A", lat=0.0, long=0.0, dockcount=1, landmark="X", installation="1/1/2013"),
        Row(station_id=2, name="B", lat=0.0, long=0.01, dockcount=1, landmark="X", installation="1/1/2013"),
        Row(station_id=3, name="C", lat=1.0, long=1.0, dockcount=1, landmark="Y", installation="1/1/2013"),
        Row(station_id=4, name="Lonely", lat=5.0, long=5.0, dockcount=1, landmark="Z", installation="1/1/2013"),
    ]

    def trip(i, d, s, a, e, b, bike):
        return Row(trip_id=i, duration=d, start_date=s, start_station=a, start_terminal=1, end_date=e,
                   end_station=b, end_terminal=1, bike_id=bike, subscriber_type="x", zip_code="1")

    trips = [
        trip(1, 100, "9/1/2015 8:00", "A", "9/1/2015 8:10", "B", 1),
        trip(2, 100, "9/1/2015 8:11", "B", "9/1/2015 8:20", "C", 1),   # gap 60 s, far city
        trip(3, 100, "9/1/2015 8:30", "C", "9/1/2015 8:40", "A", 1),   # closes a cycle in time order
        trip(4, 5, "9/1/2015 7:00", "A", "9/1/2015 7:01", "A", 2),     # loop: fills a cycle alone
        trip(5, 50, "9/1/2015 9:00", "A", "9/1/2015 9:05", "C", 3),
        trip(6, 50, "9/1/2015 9:06", "C", "9/1/2015 9:07", "B", 3),
        trip(7, 50, "9/1/2015 9:08", "B", "9/1/2015 9:09", "A", 3),    # cycle the other way round
        trip(8, None, "9/1/2015 9:00", "A", "", "B ", 4),               # null duration, bad end
        trip(9, 10, "bad", "B", "9/1/2015 8:12", "C", 1),               # unparseable start
    ]
    spark.createDataFrame(stations).write.parquet(str(base / "stations.parquet"))
    spark.createDataFrame(trips).write.parquet(str(base / "trips.parquet"))
    return str(base)


def test_cycles(spark, small_graph):
    assert rows_of(tp.shortest_bike_cycle(spark, small_graph)) == [("A", "A", "A", 2, 15, 4, 4, 4)]
    assert rows_of(tp.shortest_strict_bike_cycle(spark, small_graph)) == [("A", "C", "B", 3, 150, 5, 6, 7)]


def test_triangles(spark, small_graph):
    assert rows_of(tp.directed_triangles(spark, small_graph)) == [("A", "B", "C")]
    assert rows_of(tp.directed_triangles_both_ways(spark, small_graph)) == [("A", "B", "C"), ("A", "C", "B")]


def test_moves(spark, small_graph):
    loose = rows_of(tp.suspicious_bike_moves(spark, small_graph))
    strict = rows_of(tp.strict_suspicious_bike_moves(spark, small_graph))
    assert (1, 2, 1, "B", "C", "X", "Y") in loose
    assert strict == [(1, 2, 1, "B", "C", "X", "Y"), (5, 6, 3, "C", "B", "Y", "X")]
    assert set(strict) <= set(loose)


def test_single_station_jobs(spark, small_graph):
    # trip 4 is a loop at A, so A itself is reached
    assert rows_of(tp.stations_not_reached(spark, small_graph, "A")) == [("Lonely",)]
    assert rows_of(tp.stations_not_reached(spark, small_graph, "C")) == [("C",), ("Lonely",)]
    sub = {r.name: r.edge_count for r in tp.station_subgraph(spark, small_graph, "A").collect()}
    assert sub == {"A": 6, "B": 2, "C": 2}
    assert rows_of(tp.trip_graph_summary(spark, small_graph)) == [(4, 9)]


def test_long_paths_are_not_broadcast(spark, small_graph, capsys):
    """Paths grow with the trips, so they must be joined with each other by a shuffle however small they look."""
    tp.bike_trip_paths(spark, small_graph).explain()
    assert any("SortMergeJoin" in line and "shared" in line for line in capsys.readouterr().out.splitlines())


def strict_cycle(spark, edges):
    """The operator's answer for (id, entity, src, dst, minute, weight) edges, and the one found by trying all triples."""
    rows = [(i, k, a, b, None if m is None else f"9/1/2015 8:{m:02}", w) for i, k, a, b, m, w in edges]
    g = gr.build_graph(spark.createDataFrame([(v,) for v in "ABCD"], "name string"),
                       spark.createDataFrame(rows, "id int, bike int, a string, b string, at string, w int"), "name", "a", "b")
    got = rows_of(gr.shortest_strict_entity_cycle(g, "bike", "w", "id", "at", "M/d/yyyy H:mm"))
    usable = [e for e in edges if None not in e and {e[2], e[3]} <= set("ABCD")]
    cycles = [(x[5] + y[5] + z[5], x[0], y[0], z[0], x[2], y[2], z[2], x[1]) for x, y, z in itertools.product(usable, repeat=3)
              if x[1] == y[1] == z[1] and x[3] == y[2] and y[3] == z[2] and z[3] == x[2] and x[4] < y[4] < z[4]]
    return got, [(a, b, c, k, w, i, j, l) for w, i, j, l, a, b, c, k in sorted(cycles)[:1]]


@pytest.mark.parametrize("seed", range(4))
def test_strict_cycle_is_the_lightest_of_all_triples(spark, seed):
    """Few weights and minutes, so ties abound; also nulls, repeated rows, weights below 0 and ends that are no vertex."""
    draw = random.Random(seed)
    edges = [(i, draw.choice([1, 1, 2, None]), draw.choice("ABCDX"), draw.choice("ABCD"), draw.choice([None, *range(6)]),
              draw.choice([None, *range(-2 if seed % 2 else 3, 9)])) for i in range(70)]
    got, right = strict_cycle(spark, edges + edges[:20])
    assert got == right and len(got) == 1


@pytest.mark.parametrize("weights, ends, searched", [((1, 1, 1), "BCA", [3]), ((1, 5, 6), "BCA", [3, 13]), ((1, 5, 6), "BCD", [3, 30])])
def test_strict_cycle_leaves_heavy_edges_alone(spark, monkeypatch, weights, ends, searched):
    """Edges too heavy for the answer aren't joined; all are only if the lightest tenth holds no cycle."""
    tables, write = [], gr.materialize
    monkeypatch.setattr(gr, "materialize", lambda *args: tables.append(write(*args)) or tables[-1])
    light = [(i, 1, "ABC"[i], ends[i], i, weights[i]) for i in range(3)]
    got, right = strict_cycle(spark, light + [(i, 1, "A", "D", i, 9 if i < 13 else 900) for i in range(3, 30)])
    assert got == right and [t.count() for t in tables] == searched
