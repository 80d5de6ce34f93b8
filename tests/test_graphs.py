"""Test graph and nearest-neighbour operators against brute force on synthetic edge cases."""

import math
import random

import pytest
from pyspark.sql import functions as F

from railtally.analysis.network import drop_dominated_rides
from railtally.functions.geo import to_unit_vector
from railtally.operators import graphs
from railtally.operators.spatial import find_nearest_neighbors
from railtally.sources.scratch import Scratch
from tests.making import make_df, collect_row_set, rows


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


def test_label_propagation_prefers_lower_cost_over_fewer_hops(spark, scratch):
    chain = [(n, n + 1, 1) for n in range(20)]
    extra_edges = [
        (0, 10, 50),
        (0, 20, 21),
        (20, 0, 1),
        (5, 5, 0),
        (98, 99, 1),
        (99, 0, 1),
    ]
    edges = make_df(spark, chain + extra_edges, "source int, target int, weight int")
    seeds = make_df(spark, [(0, 0)], "node int, label int")
    actual = graphs.propagate_min_labels(
        seeds, edges, F.col("label") + F.col("weight"), scratch
    )
    assert collect_row_set(actual) == {(n, n) for n in range(21)}


def test_graphs_that_converge_early_keep_their_labels(spark, scratch):
    edges = [(size, node, node + 1) for size in (2, 15) for node in range(size)]
    seeds = make_df(spark, [(2, 0, 0), (15, 0, 0)], "graph int, node int, label int")
    chains = make_df(spark, edges, "graph int, source int, target int")
    actual = graphs.propagate_min_labels(
        seeds, chains, F.col("label") + 1, scratch, ["graph"]
    )
    assert collect_row_set(actual) == {
        (size, node, node) for size in (2, 15) for node in range(size + 1)
    }


def test_drops_ride_when_later_departure_arrives_no_later(spark):
    times = [(1, 5), (2, 9), (3, 8), (4, 8), (4, 12), (6, 10)]
    schema = "operating_day int, source string, target string, dep_actual int, arr_actual int"
    rides = make_df(
        spark, [(1, "A", "C", 2, 9), *((1, "A", "B", *pair) for pair in times)], schema
    )
    actual = collect_row_set(
        drop_dominated_rides(rides), "target", "dep_actual", "arr_actual"
    )
    assert actual == {("B", 1, 5), ("B", 4, 8), ("B", 6, 10), ("C", 2, 9)}


def test_connected_components_of_chains_hubs_and_random_graphs(spark, scratch):
    rng = random.Random(7)
    edges_by_graph = {
        "chain": [(n, n + 1) for n in range(200)],
        "hub": [(500, n) for n in range(1, 100)],
        "random": [tuple(rng.sample(range(200), 2)) for _ in range(110)],
    }
    expected = set()
    for name, edges in edges_by_graph.items():
        components = {node: {node} for edge in edges for node in edge}
        for a, b in edges:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
        expected |= {
            (name, node, min(component)) for node, component in components.items()
        }
    data = [(name, *edge) for name, edges in edges_by_graph.items() for edge in edges]
    actual = graphs.connected_components(
        make_df(spark, data, "g string, source int, target int"), scratch, ["g"]
    )
    assert collect_row_set(actual) == expected


def test_resolves_roots_and_depths_in_deep_forest(spark, scratch):
    chain = [(n, n - 1 if n else None) for n in range(150)]
    shallow_trees = [
        (1000, None),
        (2000, None),
        *((1000 + n, 1000) for n in range(1, 30)),
    ]
    actual = graphs.resolve_roots(
        make_df(spark, chain + shallow_trees, "node int, parent int"), scratch
    )
    expected = {(n, 0, n) for n in range(150)} | {
        (n, parent or n, int(bool(parent))) for n, parent in shallow_trees
    }
    assert collect_row_set(actual, "node", "root", "depth") == expected


def haversine_km(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("n_candidates", [0, 1, 150])
def test_nearest_neighbors_match_brute_force(spark, n_candidates):
    rng = random.Random(n_candidates)

    def sample_point():
        return rng.choice(
            [
                (rng.uniform(-180, 180), rng.uniform(-90, 90)),
                (rng.gauss(13.5, 0.3), rng.gauss(55.5, 0.3)),
                (rng.gauss(13.5, 0.00003), rng.gauss(55.5, 0.00003)),
                (rng.choice([-180.0, 179.999, 0.0]), rng.choice([0.0, 90.0])),
            ]
        )

    def make_points_df(points, id_col):
        df = make_df(
            spark,
            [(n, *p) for n, p in enumerate(points)],
            f"{id_col} int, lon double, lat double",
        )
        return df.withColumn("position", to_unit_vector("lon", "lat"))

    places = [sample_point() for _ in range(100)]
    candidates = [sample_point() for _ in range(n_candidates)]
    actual = rows(
        find_nearest_neighbors(
            make_points_df(places, "place"), make_points_df(candidates, "candidate")
        )
    )
    assert len(actual) == (len(places) if candidates else 0)
    for place, candidate, distance in actual:
        distances_km = [haversine_km(places[place], point) for point in candidates]
        distances_m = [round(km * 1000) for km in distances_km]
        assert candidate == distances_m.index(min(distances_m))
        assert distance == pytest.approx(distances_km[candidate], abs=1e-6)
