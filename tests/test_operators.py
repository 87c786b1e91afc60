"""Compare distributed operators with brute-force Python implementations, above and below their size thresholds."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_reference_sql, collect_rows
from tillworks.functions.geo import position
from tillworks.operators import joins
from tillworks.operators.baskets import find_frequent_pairs
from tillworks.operators.graphs import connected_components, page_rank
from tillworks.operators.markov import compute_removal_effects
from tillworks.operators.nearest import find_candidate_routes, find_nearest_site
from tillworks.operators.sequences import (
    SLICE_COLUMN,
    assign_balanced_slices,
    min_after,
    count_before,
    steps,
    sum_before,
    with_running_aggregates,
)
from tillworks.operators.time_ranges import aggregate_events_in_ranges
from tillworks.period import utc_instant
from tillworks.reports.marketing import channel_removal_effects
from tillworks.reports.products import product_browse_rank

STATE_SCHEMA = "state string, visits long, starts long, successes long"
TRANSITION_SCHEMA = "origin string, state string, count long"


@pytest.fixture
def rng():
    return random.Random(7)


def test_running_aggregates_and_steps_span_slice_boundaries(
    spark, many_partitions, rng
):
    rows = [(rng.choice("hhhhhhab"), pos, rng.randrange(-9, 99)) for pos in range(400)]
    sliced_df = assign_balanced_slices(
        spark.createDataFrame(rows, "key string, place long, value long"),
        ["key", "place"],
    )
    aggregates = {
        "rank": count_before(),
        "total": sum_before("value"),
        "lowest_ahead": min_after("value"),
    }
    expected_rows = []
    expected_transitions = Counter()
    for key in "hab":
        positions, values = zip(
            *(row[1:] for row in rows if row[0] == key), strict=True
        )
        expected_rows += [
            (pos, n, sum(values[:n]), min(values[n + 1 :], default=None))
            for n, pos in enumerate(positions)
        ]
        expected_transitions.update(pairwise([None, *values]))

    result_df = with_running_aggregates(
        sliced_df, ["key"], ["place"], aggregates
    ).select("place", *aggregates)

    assert sliced_df.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0] < 100
    assert sorted(result_df.collect()) == sorted(expected_rows)
    assert (
        Counter(map(tuple, steps(sliced_df, "key", ["place"], "value").collect()))
        == expected_transitions
    )


@pytest.mark.parametrize("max_joined", [0, 20, 1000])
def test_range_aggregation_is_independent_of_hot_key_threshold(spark, rng, max_joined):
    def random_key():
        return rng.choice([1, 1, 1, 1, 2, 3, None])

    def random_timestamp():
        return utc_instant("2024-01-01") + timedelta(minutes=20 * rng.randrange(30))

    events = [
        {"key": random_key(), "at": random_timestamp(), "value": rng.choice("abc")}
        for _ in range(90)
    ]
    ranges = [
        {
            "key": random_key(),
            "range_start": random_timestamp(),
            "range_end": random_timestamp(),
        }
        for _ in range(120)
    ]
    expected = []
    for interval in ranges:
        key_events = (
            event
            for event in events
            if interval["key"] is not None and event["key"] == interval["key"]
        )
        in_range = sorted(
            (e["at"], e["value"])
            for e in key_events
            if interval["range_start"] <= e["at"] <= interval["range_end"]
        )
        first, last = (
            (in_range[0][1], next(v for ts, v in in_range if ts == in_range[-1][0]))
            if in_range
            else (None, None)
        )
        expected.append(
            interval
            | {"event_count": len(in_range), "first_value": first, "last_value": last}
        )

    result_df = aggregate_events_in_ranges(
        spark.createDataFrame(
            ranges, "key long, range_start timestamp, range_end timestamp"
        ),
        spark.createDataFrame(events, "key long, at timestamp, value string"),
        "key",
        max_joined,
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(("limit", "kept"), [(3, [40, 43]), (2, [40, 41, 42, 43])])
def test_prefilter_keeps_all_matching_keys(spark, monkeypatch, limit, kept):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    keys_df = spark.createDataFrame([(43,), (40,), (40,), (None,)], "id long")

    assert (
        sorted(
            row.id
            for row in joins.prefilter_by_keys(
                spark.range(100), keys_df, "id"
            ).collect()
        )
        == kept
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark, rng):
    nodes = rng.sample(range(-500, 500), 600)
    chain = nodes[:300]
    star = nodes[300:500]
    cycle = nodes[500:]
    sorted_chain = list(range(1000, 1064))
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle[:1]),
        *pairwise(sorted_chain),
    ]
    expected = {
        node: min(component)
        for component in (chain, star, cycle, sorted_chain)
        for node in component
        if node != min(component)
    }

    actual = connected_components(
        spark.createDataFrame(edges * 2, "one long, other long")
    ).collect()

    assert sorted(actual) == sorted(expected.items())


def power_iteration(nodes, edges, iterations):
    out_degree = Counter(origin for origin, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for origin, node in edges:
            contributions[node] += scores[origin] / out_degree[origin]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_page_rank_above_broadcast_threshold(spark, rng):
    edges = [(rng.randrange(12), rng.randrange(4, 18)) for _ in range(60)]
    weighted_edges = [(*edge, count) for edge, count in Counter(edges).items()]
    edges_df = spark.createDataFrame(
        weighted_edges, "origin long, node long, weight long"
    )

    scores_df = page_rank(
        spark.range(20).toDF("node"), edges_df, passes=3, max_broadcast=19
    )

    assert dict(scores_df.collect()) == pytest.approx(
        power_iteration(range(20), edges, 3), rel=1e-12
    )


@pytest.mark.parametrize("shop", ["messy", "typical", "empty"])
def test_browse_rank_matches_power_iteration(spark, request, shop):
    source = request.getfixturevalue(shop)
    sessions = defaultdict(list)
    for view in collect_rows(run_reference_sql("product_page_views", source)):
        if view["session_id"] and view["sequence_number"] is not None:
            sessions[view["session_id"]].append(
                (view["sequence_number"], view["event_at"], view["product_id"])
            )
    paths = [[product for *_, product in sorted(views)] for views in sessions.values()]
    edges = [
        (origin, node)
        for path in paths
        for origin, node in pairwise(path)
        if origin != node
    ]
    in_degree = Counter(node for _, node in edges)
    out_degree = Counter(origin for origin, _ in edges)
    scores = (
        power_iteration({product for path in paths for product in path}, edges, 20)
        if paths
        else {}
    )

    expected = [
        {
            "product_id": product,
            "moves_in": in_degree[product],
            "moves_out": out_degree[product],
            "browse_rank": score,
        }
        for product, score in scores.items()
    ]
    assert_same_rows(product_browse_rank(spark, source), expected)


@pytest.mark.parametrize("tile_items", [1, 5, 1000])
def test_frequent_pairs_are_independent_of_tile_size(spark, rng, tile_items):
    baskets = [
        rng.sample(range(60), size) for size in [60, 25, 25, 12, 6] + [1, 2, 3, 4] * 10
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2 + [None]
    ]

    pairs_df = find_frequent_pairs(
        spark.createDataFrame(basket_items, "basket long, item long"), tile_items
    )

    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n * len(baskets) / item_counts[a] / item_counts[b],
        )
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    assert_same_rows(
        pairs_df, [dict(zip(pairs_df.columns, pair, strict=True)) for pair in expected]
    )


@pytest.mark.parametrize("max_listed", [100, 10])
def test_nearest_site_with_linear_and_tree_search(spark, rng, max_listed):
    def random_locations(count):
        return [
            (location_id, rng.uniform(-90, 90), rng.uniform(-180, 180))
            for location_id in range(count)
        ]

    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return np.array(
            [
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            ]
        )

    def great_circle_km(u, v):
        return 6371 * math.atan2(np.linalg.norm(np.cross(u, v)), u @ v)

    def create_locations_df(rows, id_column):
        return spark.createDataFrame(
            rows, f"{id_column} long, lat double, lon double"
        ).withColumn("position", position_expr)

    position_expr = position("lat", "lon")
    sites = random_locations(30) + [(41, 10.0, 179.9), (40, 10.0, 179.9)]
    points = random_locations(80) + [
        (80, 10.0, -179.9),
        (81, 90.0, 0.0),
        (82, 10.0, 179.9),
    ]
    expected = [{"point": 99, "site": None, "distance_km": None}]
    for point, *coords in points:
        distance, site = min(
            (
                great_circle_km(to_unit_vector(*coords), to_unit_vector(*site_coords)),
                site,
            )
            for site, *site_coords in sites
        )
        expected.append({"point": point, "site": site, "distance_km": distance})

    invalid_sites = [(None, 90.0, 0.0), (50, 91.0, 0.0)]
    result_df = find_nearest_site(
        create_locations_df([*points, (99, None, 5.0)], "point"),
        create_locations_df(sites + invalid_sites, "site"),
        max_listed,
    )
    assert_same_rows(result_df, expected)


def test_candidate_routes_are_pruned_for_distant_site_cluster(spark, rng):
    def random_locations_df(id_column, position_column, count, lat, lon, spread):
        rows = [
            (location_id, lat + spread * rng.random(), lon + spread * rng.random())
            for location_id in range(count)
        ]
        df = spark.createDataFrame(
            pa.table(list(zip(*rows, strict=True)), names=[id_column, "lat", "lon"])
        )
        return df.select(id_column, position("lat", "lon").alias(position_column))

    sites_df = random_locations_df("site", "site_position", 2000, 48, 11, spread=2)
    points_df = random_locations_df("point", "position", 40, -40, -70, spread=30)

    routes = (
        find_candidate_routes(points_df, sites_df, leaf_sites=16)
        .select("point", "route.distance_km", "route.site")
        .collect()
    )

    nearest_by_point = {point: site for point, _, site in sorted(routes, reverse=True)}
    brute_force_df = find_nearest_site(
        points_df, sites_df.toDF("site", "position"), max_listed=2000
    )
    assert nearest_by_point == dict(brute_force_df.select("point", "site").collect())
    assert len(routes) < 40 * 2000 / 20


@pytest.mark.parametrize("shop", ["messy", "typical", "empty"])
def test_removal_effects_match_direct_solve_of_each_reduced_chain(spark, request, shop):
    source = request.getfixturevalue(shop)
    start = object()
    conversion = object()
    drop_off = object()
    journeys = defaultdict(list)
    transitions = defaultdict(Counter)
    for session in sorted(
        collect_rows(run_reference_sql("fct_sessions", source)),
        key=lambda s: (s["started_at"], s["session_id"]),
    ):
        if session["customer_id"] is not None and session["traffic_source"] is not None:
            journeys[session["customer_id"]] += [
                session["traffic_source"],
                *[conversion, start] * session["has_purchase"],
            ]
    for path in journeys.values():
        for origin, state in pairwise(
            [start, *path[:-1]] if path[-1] is start else [start, *path, drop_off]
        ):
            transitions[origin][state] += 1

    def conversion_probability(removed_channel):
        states = [
            state for state in transitions if state not in (conversion, removed_channel)
        ]
        probabilities = np.array(
            [
                [
                    transitions[a][b] / transitions[a].total()
                    for b in [*states, conversion]
                ]
                for a in states
            ]
        )
        return float(
            np.linalg.solve(
                np.identity(len(states)) - probabilities[:, :-1], probabilities[:, -1]
            )[states.index(start)]
        )

    expected = [
        {
            "traffic_source": channel,
            "session_count": transitions[channel].total(),
            "base_probability": conversion_probability(None),
            "probability_without": conversion_probability(channel),
            "removal_effect": 1
            - conversion_probability(channel) / conversion_probability(None),
        }
        for channel in transitions
        if isinstance(channel, str)
    ]
    assert_same_rows(channel_removal_effects(spark, source), expected)


def assert_removal_effects_match_direct_solve(spark, counts, starts, successes, visits):
    """Check removal effects for a transition count matrix against a direct linear solve for a sample of states."""

    def success_probability(state_subset):
        transition_matrix = (counts / visits[:, None])[
            np.ix_(state_subset, state_subset)
        ]
        return (
            starts[state_subset]
            / starts.sum()
            @ np.linalg.solve(
                np.identity(len(state_subset)) - transition_matrix,
                (successes / visits)[state_subset],
            )
        )

    state_ids, (origins, destinations) = np.arange(len(visits)), np.nonzero(counts)
    states = pa.table(
        {"state": state_ids, "visits": visits, "starts": starts, "successes": successes}
    )
    transitions = pa.table(
        {
            "origin": origins,
            "state": destinations,
            "count": counts[origins, destinations],
        }
    )

    effects = sorted(
        compute_removal_effects(
            spark.createDataFrame(states), spark.createDataFrame(transitions)
        ).collect()
    )

    assert len(effects) == len(visits)
    assert effects[0].base_probability == pytest.approx(
        success_probability(state_ids), rel=1e-7
    )
    for row in effects[:: len(visits) // 4 + 1]:
        assert row.probability_without == pytest.approx(
            success_probability(np.delete(state_ids, row.state)), rel=1e-7, abs=1e-9
        )


def test_removal_effects_with_many_states(spark):
    rng, num_states = random.Random(0), 1200
    successors = [rng.sample(range(num_states), 5) for _ in range(num_states)]
    counts, (starts, successes, visits) = np.zeros(
        (num_states, num_states), int
    ), np.zeros((3, num_states), int)
    for start_state in [*range(num_states)] * 3:
        walk = [start_state]
        while rng.random() < 0.9:
            walk.append(rng.choice(successors[walk[-1]]))
        np.add.at(counts, (walk[:-1], walk[1:]), 1)
        np.add.at(visits, walk, 1)
        starts[start_state] += 1
        successes[walk[-1]] += rng.random() < 0.3

    assert_removal_effects_match_direct_solve(spark, counts, starts, successes, visits)


def test_removal_effects_with_million_step_walk(spark):
    counts = np.array([[0, 500_000, 1], [499_999, 0, 0], [0, 0, 4]])
    starts = np.array([2, 0, 3])

    assert_removal_effects_match_direct_solve(
        spark, counts, starts, np.array([0, 1, 2]), counts.sum(axis=0) + starts
    )


def test_removal_effect_is_null_without_successes(spark):
    states_df = spark.createDataFrame([("a", 3, 2, 0)], STATE_SCHEMA)
    transitions_df = spark.createDataFrame([("a", "a", 1)], TRANSITION_SCHEMA)

    assert compute_removal_effects(states_df, transitions_df).first()[-3:] == (
        0.0,
        0.0,
        None,
    )
