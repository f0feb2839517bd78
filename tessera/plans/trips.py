"""Jobs over the bike-trip graph: stations are vertices keyed by name, trips are directed edges.

Names are compared exactly (case, accents, trailing spaces). Dates are text in
``M/d/yyyy H:mm`` read as UTC; text that does not parse makes a trip drop out of any
condition on its time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.dates import TRIP_TIME_FORMAT
from tessera.operators import graph as gr
from tessera.operators.relational import sample_rows
from tessera.session import table

# Station used by the single-station jobs unless another is given.
DEFAULT_STATION = "Central Rail Depot"


def trip_graph(spark: SparkSession, base: str) -> gr.Graph:
    return gr.build_graph(table(spark, base, "stations"), table(spark, base, "trips"), "name", "start_station", "end_station")


def trip_graph_summary(spark: SparkSession, base: str) -> DataFrame:
    """Vertex and edge counts of the trip graph; parallel edges, loops and dangling edges count."""
    return gr.graph_summary(trip_graph(spark, base))


TRIP_GRAPH_SUMMARY_SQL = "SELECT (SELECT COUNT(*) FROM stations) AS vertex_count, (SELECT COUNT(*) FROM trips) AS edge_count"


def route_trip_counts(spark: SparkSession, base: str) -> DataFrame:
    """Trips per ordered (src, dst) route, busiest first; a null end is its own route."""
    return gr.route_counts(trip_graph(spark, base))


ROUTE_TRIP_COUNTS_SQL = "SELECT start_station AS src, end_station AS dst, COUNT(*) AS trip_count FROM trips GROUP BY 1, 2"


def station_route_counts(spark: SparkSession, base: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Route counts among trips that start or end at ``station``."""
    return gr.incident_route_counts(trip_graph(spark, base), station)


STATION_ROUTE_COUNTS_SQL = f"""
SELECT start_station AS src, end_station AS dst, COUNT(*) AS trip_count FROM trips
WHERE start_station = '{DEFAULT_STATION}' OR end_station = '{DEFAULT_STATION}' GROUP BY 1, 2
"""


def stations_not_reached(spark: SparkSession, base: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Stations that no trip starting at ``station`` ends at."""
    return gr.never_reached_from(trip_graph(spark, base), station).withColumnRenamed("id", "name")


STATIONS_NOT_REACHED_SQL = f"""
SELECT DISTINCT name FROM stations
WHERE name NOT IN (SELECT end_station FROM trips WHERE start_station = '{DEFAULT_STATION}' AND end_station IS NOT NULL)
"""


def station_in_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Trips ending at each end-station value; the first row is the busiest station."""
    return gr.in_degrees(trip_graph(spark, base))


STATION_IN_DEGREES_SQL = "SELECT end_station AS id, COUNT(*) AS in_degree FROM trips WHERE end_station IS NOT NULL GROUP BY 1"


def longest_trip(spark: SparkSession, base: str) -> DataFrame:
    """The trip of largest duration, ties to the smallest trip_id."""
    best = gr.longest_edge(trip_graph(spark, base), "duration", "trip_id")
    return best.select("trip_id", "src", "dst", "duration", "bike_id", "start_date", "end_date")


LONGEST_TRIP_SQL = """
SELECT trip_id, start_station AS src, end_station AS dst, duration, bike_id, start_date, end_date
FROM trips WHERE duration IS NOT NULL ORDER BY duration DESC, trip_id LIMIT 1
"""


def trip_sample(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample of trips decided by md5 of ``seed:trip_id``."""
    return sample_rows(table(spark, base, "trips"), "trip_id", fraction, seed)


TRIP_SAMPLE_SQL = """
SELECT * FROM trips
WHERE CAST(('0x' || substr(md5('42:' || CAST(trip_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1
"""


def shortest_bike_cycle(spark: SparkSession, base: str) -> DataFrame:
    """Least-duration three-trip cycle a->b->c->a by one bike; trips may repeat."""
    return gr.shortest_entity_cycle(trip_graph(spark, base), "bike_id", "duration", "trip_id")


_EDGES_SQL = """
(SELECT t.* FROM trips t
 WHERE t.start_station IN (SELECT name FROM stations) AND t.end_station IN (SELECT name FROM stations))
"""

SHORTEST_BIKE_CYCLE_SQL = f"""
WITH e AS (SELECT * FROM {_EDGES_SQL} WHERE duration IS NOT NULL),
best AS (SELECT bike_id, start_station AS src, end_station AS dst,
                arg_min(trip_id, (duration, trip_id)) AS t, MIN(duration) AS w
         FROM e GROUP BY 1, 2, 3)
SELECT e1.src AS station_a, e1.dst AS station_b, e2.dst AS station_c, e1.bike_id,
       CAST(e1.w + e2.w + e3.w AS BIGINT) AS total_duration, e1.t AS trip_1, e2.t AS trip_2, e3.t AS trip_3
FROM best e1 JOIN best e2 ON e1.bike_id = e2.bike_id AND e1.dst = e2.src
JOIN best e3 ON e3.bike_id = e1.bike_id AND e3.src = e2.dst AND e3.dst = e1.src
ORDER BY total_duration, trip_1, trip_2, trip_3 LIMIT 1
"""


def shortest_strict_bike_cycle(spark: SparkSession, base: str) -> DataFrame:
    """Least-duration cycle of three different trips of one bike in strictly increasing start time."""
    return gr.shortest_strict_entity_cycle(trip_graph(spark, base), "bike_id", "duration", "trip_id", "start_date", TRIP_TIME_FORMAT)


SHORTEST_STRICT_BIKE_CYCLE_SQL = f"""
WITH e AS (SELECT *, epoch(try_strptime(start_date, '%-m/%-d/%Y %-H:%M')) AS s
           FROM {_EDGES_SQL} WHERE duration IS NOT NULL),
v AS (SELECT * FROM e WHERE s IS NOT NULL)
SELECT e1.start_station AS station_a, e1.end_station AS station_b, e2.end_station AS station_c, e1.bike_id,
       CAST(e1.duration + e2.duration + e3.duration AS BIGINT) AS total_duration,
       e1.trip_id AS trip_1, e2.trip_id AS trip_2, e3.trip_id AS trip_3
FROM v e1 JOIN v e2 ON e1.bike_id = e2.bike_id AND e1.end_station = e2.start_station AND e1.s < e2.s
JOIN v e3 ON e3.bike_id = e1.bike_id AND e3.start_station = e2.end_station AND e3.end_station = e1.start_station AND e2.s < e3.s
ORDER BY total_duration, trip_1, trip_2, trip_3 LIMIT 1
"""


def _moves_args():
    return dict(entity="bike_id", trip_id="trip_id", start="start_date", end="end_date", fmt=TRIP_TIME_FORMAT,
                vertex_city="landmark", lat="lat", lon="long")


def suspicious_bike_moves(spark: SparkSession, base: str) -> DataFrame:
    """Trip pairs of one bike where the second starts at most 120 s after the first ends, in a far city."""
    return gr.suspicious_moves(trip_graph(spark, base), **_moves_args())


_FAR_SQL = """
(SELECT s1.name AS b, s2.name AS c, s1.landmark AS city_1, s2.landmark AS city_2 FROM stations s1, stations s2
 WHERE s1.landmark <> s2.landmark AND 111 * sqrt(pow(s1.lat - s2.lat, 2) + pow(s1.long - s2.long, 2)) > 10)
"""

SUSPICIOUS_BIKE_MOVES_SQL = f"""
WITH e AS (SELECT *, epoch(try_strptime(start_date, '%-m/%-d/%Y %-H:%M')) AS s,
                  epoch(try_strptime(end_date, '%-m/%-d/%Y %-H:%M')) AS en FROM {_EDGES_SQL})
SELECT e1.trip_id AS first_trip_id, e2.trip_id AS second_trip_id, e1.bike_id, f.b AS start_station,
       f.c AS end_station, f.city_1, f.city_2
FROM e e1 JOIN e e2 ON e1.bike_id = e2.bike_id AND e1.end_station = e2.start_station
JOIN {_FAR_SQL} f ON f.b = e2.start_station AND f.c = e2.end_station
WHERE e2.s - e1.en <= 120
"""


def strict_suspicious_bike_moves(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive trips of one bike, the next starting 0-120 s after the previous ends, in a far city."""
    return gr.strict_suspicious_moves(trip_graph(spark, base), **_moves_args())


STRICT_SUSPICIOUS_BIKE_MOVES_SQL = f"""
WITH t AS (SELECT *, epoch(try_strptime(start_date, '%-m/%-d/%Y %-H:%M')) AS s,
                  epoch(try_strptime(end_date, '%-m/%-d/%Y %-H:%M')) AS en FROM trips),
o AS (SELECT trip_id, bike_id, end_station AS b, en,
             lead(trip_id) OVER w AS t2, lead(start_station) OVER w AS b2, lead(end_station) OVER w AS c,
             lead(s) OVER w AS s2
      FROM t WHERE s IS NOT NULL WINDOW w AS (PARTITION BY bike_id ORDER BY s, trip_id))
SELECT o.trip_id AS first_trip_id, o.t2 AS second_trip_id, o.bike_id, f.b AS start_station, f.c AS end_station,
       f.city_1, f.city_2
FROM o JOIN {_FAR_SQL} f ON f.b = o.b AND f.c = o.c
WHERE o.t2 IS NOT NULL AND o.b = o.b2 AND o.s2 - o.en BETWEEN 0 AND 120
"""


def station_subgraph(spark: SparkSession, base: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Stations touched by trips that start or end at ``station``, with their touching-trip counts."""
    sub = gr.incident_subgraph(trip_graph(spark, base), station)
    return sub.vertices.select("name", "station_id", "lat", "long", "dockcount", "landmark", "installation", "edge_count")


def station_subgraph_edges(spark: SparkSession, base: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Every trip touching ``station``, with all its columns."""
    return gr.incident_subgraph(trip_graph(spark, base), station).edges


STATION_SUBGRAPH_SQL = f"""
WITH e AS (SELECT * FROM trips WHERE start_station = '{DEFAULT_STATION}' OR end_station = '{DEFAULT_STATION}'),
touch AS (SELECT name, COUNT(*) AS edge_count FROM (
    SELECT start_station AS name FROM e
    UNION ALL SELECT end_station FROM e WHERE end_station IS DISTINCT FROM start_station) GROUP BY name)
SELECT s.name, s.station_id, s.lat, s.long, s.dockcount, s.landmark, s.installation, touch.edge_count
FROM stations s JOIN touch ON s.name = touch.name
"""


def directed_triangles(spark: SparkSession, base: str) -> DataFrame:
    """Distinct station triangles a->b->c->a with a < b < c."""
    return gr.directed_triangles(trip_graph(spark, base))


_PAIRS_SQL = f"(SELECT DISTINCT start_station AS src, end_station AS dst FROM {_EDGES_SQL} WHERE start_station <> end_station)"

DIRECTED_TRIANGLES_SQL = f"""
SELECT DISTINCT p1.src AS station_a, p1.dst AS station_b, p2.dst AS station_c
FROM {_PAIRS_SQL} p1 JOIN {_PAIRS_SQL} p2 ON p1.dst = p2.src JOIN {_PAIRS_SQL} p3 ON p3.src = p2.dst AND p3.dst = p1.src
WHERE p1.src < p1.dst AND p1.dst < p2.dst
"""


def directed_triangles_both_ways(spark: SparkSession, base: str) -> DataFrame:
    """Every directed 3-cycle of distinct stations, once, starting at its smallest station."""
    return gr.directed_triangles(trip_graph(spark, base), both_ways=True)


DIRECTED_TRIANGLES_BOTH_WAYS_SQL = f"""
SELECT DISTINCT p1.src AS station_a, p1.dst AS station_b, p2.dst AS station_c
FROM {_PAIRS_SQL} p1 JOIN {_PAIRS_SQL} p2 ON p1.dst = p2.src JOIN {_PAIRS_SQL} p3 ON p3.src = p2.dst AND p3.dst = p1.src
WHERE p1.src < p1.dst AND p1.src < p2.dst AND p1.dst <> p2.dst
"""


def two_hop_paths(spark: SparkSession, base: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Distinct (start, intermediate, end) two-trip paths leaving ``station``."""
    return gr.two_hop_paths(trip_graph(spark, base), station)


TWO_HOP_PATHS_SQL = f"""
WITH p AS (SELECT DISTINCT start_station AS src, end_station AS dst FROM {_EDGES_SQL})
SELECT DISTINCT p1.src AS start, p1.dst AS intermediate, p2.dst AS "end"
FROM p p1 JOIN p p2 ON p1.dst = p2.src WHERE p1.src = '{DEFAULT_STATION}'
"""


def sampled_triangles(spark: SparkSession, base: str, fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """Triangles a < b < c over all trips or, as a cheaper look, over a repeatable ``fraction`` of them."""
    g = trip_graph(spark, base)
    if fraction >= 1.0:
        return gr.directed_triangles(g)
    return gr.directed_triangles(gr.Graph(g.vertices, sample_rows(g.edges, "trip_id", fraction, seed)))


def bike_trip_paths(spark: SparkSession, base: str) -> DataFrame:
    """Paths of two or three trips that one bike rode directly after each other, with the stations and cities they pass."""
    paths = gr.successive_paths(trip_graph(spark, base), "bike_id", "trip_id", "start_date", TRIP_TIME_FORMAT, "duration", "landmark")
    return paths.withColumnsRenamed({"edges": "trip_ids", "weights": "durations", "vertices": "stations"})


BIKE_TRIP_PATHS_SQL = """
WITH timed AS (
    SELECT *, try_strptime(start_date, '%m/%d/%Y %H:%M') AS t FROM trips
), ordered AS (
    SELECT bike_id, trip_id, duration, start_station AS a, end_station AS b,
           lead(trip_id) OVER w AS id2, lead(duration) OVER w AS d2, lead(start_station) OVER w AS a2, lead(end_station) OVER w AS b2,
           lead(trip_id, 2) OVER w AS id3, lead(duration, 2) OVER w AS d3, lead(start_station, 2) OVER w AS a3, lead(end_station, 2) OVER w AS b3
    FROM timed WHERE t IS NOT NULL WINDOW w AS (PARTITION BY bike_id ORDER BY t, trip_id)
), paths AS (
    SELECT o.*, s1.landmark AS c1, s2.landmark AS c2, s3.landmark AS c3
    FROM ordered o JOIN stations s1 ON s1.name = a JOIN stations s2 ON s2.name = b JOIN stations s3 ON s3.name = b2
    WHERE b = a2
)
SELECT trip_id AS first_trip_id, 2 AS hops, bike_id, [trip_id, id2] AS trip_ids, [duration, d2] AS durations,
       [a, b, b2] AS stations, [c1, c2, c3] AS cities, a = b2 AS closed
FROM paths
UNION ALL
SELECT trip_id, 3, bike_id, [trip_id, id2, id3], [duration, d2, d3], [a, b, b2, b3], [c1, c2, c3, s4.landmark], a = b3
FROM paths JOIN stations s4 ON s4.name = b3 WHERE b2 = a3
"""
