"""Compare skew-aware operators with brute-force results, above and below their size thresholds."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import desc, median, spark_partition_id

from spokecast.catalog import get_jobs
from spokecast.operators import joins, network, places
from spokecast.operators.components import connected_components
from spokecast.operators.joins import BROADCAST_BYTES_CONF, lookup_join, bloom_anti_join
from spokecast.operators.quantiles import (
    exact_quantiles,
    exact_medians_with_group_sizes,
)
from spokecast.operators.ranking import top_k, with_rank, with_running_totals
from spokecast.operators.siting import select_spaced_sites
from spokecast.operators.spatial import (
    box_join,
    prefilter_boxes,
    with_nearest_neighbor,
    aggregate_within_radius,
)
from spokecast.operators.staging import get_staged_size, stage
from spokecast.schemas import BBOX_COLUMNS
from tests.builders import (
    make_df,
    park,
    place,
    get_executed_plan,
    make_rectangle,
    collect_sorted,
)
from tests.compare import assert_matches_reference, assert_same_table


def distance_km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def reference_components(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.fixture
def skewed():
    """Return (id, key, value) rows dominated by a single hot key."""
    rng = random.Random(1)
    keys = ["hot"] * 300 + ["warm"] * 40 + ["pair"] * 2 + ["single"]
    rng.shuffle(keys)
    return [(i, key, rng.randint(0, 60)) for i, key in enumerate(keys)]


SKEWED_SCHEMA = "id int, key string, value int"


def test_staged_size_counts_rows_and_variable_length_values(spark):
    rows = [("x" * 5000, [1.0] * 1000), (None, None)]
    staged_df = stage(make_df(spark, rows, "text string, numbers array<double>"))
    assert get_staged_size(staged_df).rows == 2
    assert get_staged_size(staged_df).bytes >= 13_000
    assert stage(staged_df) is staged_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(strained_spark, skewed, how):
    facts_df = make_df(strained_spark, [*skewed, (999, None, 0)], SKEWED_SCHEMA)
    lookup_df = make_df(
        strained_spark, [("hot", 1), ("hot", 2), ("pair", 3)], "key string, tag int"
    )
    joined_df = lookup_join(facts_df, lookup_df, "key", how, salt_by=["id"])
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert collect_sorted(joined_df) == collect_sorted(
        facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("salt_by", [(), ["_salt"]])
def test_lookup_join_preserves_columns_that_collide_with_salt_column(
    either_spark, salt_by
):
    facts_df = make_df(either_spark, [("a", 1), ("a", 2)], "key string, _salt int")
    lookup_df = make_df(either_spark, [("a", 3)], "key string, _SALT_ int")
    assert collect_sorted(lookup_join(facts_df, lookup_df, "key", salt_by=salt_by)) == [
        ("a", 1, 3),
        ("a", 2, 3),
    ]


@pytest.mark.parametrize(
    ("limit", "most_shuffled"), [(10**7, 0), (20_000, 12_000), (0, 100_001)]
)
def test_bloom_filter_reduces_rows_shuffled_by_anti_join(
    spark, monkeypatch, limit, most_shuffled
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, limit)
    facts_df = session.range(-1, 100_000).selectExpr(
        "id AS _bitmap", "nullif(id, -1) AS key"
    )
    lookup_df = session.range(0, 100_000, 10).selectExpr("int(id) AS key")
    shuffled_counts = []
    shuffle_join = joins.shuffle_join
    monkeypatch.setattr(
        joins,
        "shuffle_join",
        lambda *args: shuffled_counts.append(args[0].count()) or shuffle_join(*args),
    )
    unmatched_df = bloom_anti_join(facts_df, lookup_df, "key")
    assert_same_table(
        unmatched_df.toArrow(), facts_df.join(lookup_df, "key", "left_anti").toArrow()
    )
    assert sum(shuffled_counts) <= most_shuffled


def test_salted_join_spreads_hot_key_across_partitions(strained_spark, skewed):
    lookup_df = make_df(strained_spark, [("hot",)], "key string")
    joined_df = lookup_join(
        make_df(strained_spark, skewed, SKEWED_SCHEMA), lookup_df, "key", salt_by=["id"]
    )
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert len(partition_counts) == 3


def test_salted_join_matches_equal_keys_of_different_types(strained_spark):
    facts_df = make_df(strained_spark, [(i, 0) for i in range(50)], "id int, key int")
    lookup_df = make_df(strained_spark, [(-0.0,)], "key double")
    assert lookup_join(facts_df, lookup_df, "key", salt_by=["id"]).count() == 50


def test_small_lookup_is_broadcast_without_shuffling_facts(spark, skewed):
    lookup_df = make_df(spark, [("hot",)], "key string")
    joined_df = lookup_join(make_df(spark, skewed, SKEWED_SCHEMA), lookup_df, "key")
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
    assert "hashpartitioning" not in get_executed_plan(joined_df)


def test_ranks_and_running_totals(either_spark, skewed):
    expected = []
    for _, group in itertools.groupby(
        sorted(skewed, key=lambda r: r[1]), key=lambda r: r[1]
    ):
        sorted_rows = sorted(group, key=lambda row: (-row[2], row[0]))
        running_totals = list(itertools.accumulate(row[2] for row in sorted_rows))
        expected += [
            (row[0], i + 1, running_totals[i], running_totals[-1])
            for i, row in enumerate(sorted_rows)
        ]

    df = make_df(either_spark, skewed, SKEWED_SCHEMA)
    order_by = [desc("value"), "id"]
    ranked_df = with_rank(df, ["key"], order_by, "rank")
    totals_df = with_running_totals(ranked_df, ["key"], order_by, {"sum": "value"})
    assert collect_sorted(
        totals_df, "id", "rank", "sum_so_far", "sum_in_all"
    ) == sorted(expected)
    top_df = top_k(df, ["key"], order_by, 3, "rank")
    assert collect_sorted(top_df, "id", "rank") == sorted(
        row[:2] for row in expected if row[1] <= 3
    )


def test_ranking_spreads_hot_key_across_partitions(strained_spark, skewed):
    ranked_df = with_rank(
        make_df(strained_spark, skewed, SKEWED_SCHEMA), ["key"], ["value", "id"], "rank"
    )
    partition_counts = ranked_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 300


def test_exact_quantiles(either_spark, skewed):
    df = make_df(either_spark, [*skewed, (999, "hot", None)], SKEWED_SCHEMA)
    probabilities = (0.0, 0.25, 0.5, 0.9, 1.0)
    quantile_specs = {
        f"q{i}": ("value", probability) for i, probability in enumerate(probabilities)
    }
    quantile_specs["middle_id"] = ("id", 0.5)
    actual = exact_quantiles(df, ["key"], quantile_specs).collect()
    assert len(actual) == 4
    for key, *quantiles, median_id in actual:
        ids, _, values = zip(*(row for row in skewed if row[1] == key), strict=True)
        assert quantiles == pytest.approx(np.quantile(values, probabilities))
        assert median_id == np.median([*ids, 999] if key == "hot" else ids)
    global_quantiles = exact_quantiles(df, [], quantile_specs).first()
    assert global_quantiles[:-1] == pytest.approx(
        np.quantile([row[2] for row in skewed], probabilities)
    )
    assert collect_sorted(exact_quantiles(df.limit(0), [], quantile_specs)) == [
        (None,) * 6
    ]


def test_exact_medians_with_precomputed_group_sizes(either_spark, skewed):
    df = make_df(either_spark, skewed, SKEWED_SCHEMA)
    medians_df = exact_medians_with_group_sizes(
        df, df.groupBy("key").count(), "value", "median"
    )
    assert collect_sorted(medians_df) == collect_sorted(
        df.groupBy("key").agg(median("value"))
    )


@pytest.mark.parametrize(
    "name", ["station_net_flow", "station_corridors", "station_days_located"]
)
def test_jobs_match_reference_when_groups_exceed_size_threshold(
    strained_spark, awkward_dir, name
):
    assert_matches_reference(
        get_jobs()[name](strained_spark, awkward_dir), name, awkward_dir
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(100), 100)
    edges = [
        *itertools.pairwise(path_nodes),
        *((500, leaf) for leaf in range(200, 300)),
        (7000, 7000),
    ]
    roots = reference_components({*itertools.chain(*edges)}, edges)
    components_df = connected_components(
        make_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert collect_sorted(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_box_join_returns_each_pair_once_for_any_box_size(either_spark):
    rng = random.Random(3)

    def generate_boxes(count, sizes):
        for i in range(count):
            lat, lon = (rng.randint(-12, 12) / 256 for _ in range(2))
            yield i, lat, lat + rng.choice(sizes), lon, lon + rng.choice(sizes)

    boxes = [
        *generate_boxes(300, [0, 0, 1 / 256, 0.02, 0.4, 70, 1e9]),
        (900, 1.0, 0.0, 0.0, 1.0),
    ]
    windows = list(generate_boxes(40, [0, 1 / 128, 0.011]))
    pairs_df = box_join(
        make_df(
            either_spark,
            boxes,
            "b int, " + ", ".join(f"{column} double" for column in BBOX_COLUMNS),
        ),
        make_df(
            either_spark,
            windows,
            "w int, south double, north double, west double, east double",
        ),
        "b",
    )
    assert collect_sorted(pairs_df, "b", "w") == [
        (box_id, window_id)
        for box_id, min_lat, max_lat, min_lon, max_lon in boxes
        for window_id, south, north, west, east in windows
        if max(min_lat, south) <= min(max_lat, north)
        and max(min_lon, west) <= min(max_lon, east)
    ]


def test_broadcast_box_join_spreads_dense_area_across_partitions(spark):
    rng = random.Random(9)
    points = [(i, rng.uniform(0, 0.004), rng.uniform(0, 0.004)) for i in range(800)]
    boxes = [(i, lat, lat, lon, lon) for i, lat, lon in points]
    windows = [(i, lat, lat + 0.002, lon, lon + 0.002) for i, lat, lon in points[:50]]
    box_schema = "b int, " + ", ".join(f"{column} double" for column in BBOX_COLUMNS)
    pairs_df = box_join(
        make_df(spark, boxes, box_schema).coalesce(1),
        make_df(
            spark,
            windows,
            "w int, south double, north double, west double, east double",
        ),
        "b",
    ).withColumn("task", spark_partition_id())
    assert "BroadcastHashJoin" in get_executed_plan(pairs_df)
    actual = collect_sorted(pairs_df, "b", "w", "task")
    assert [row[:2] for row in actual] == [
        (box_id, window_id)
        for box_id, lat, lon in points
        for window_id, south, north, west, east in windows
        if south <= lat <= north and west <= lon <= east
    ]
    assert np.bincount([row[2] for row in actual]).max() < len(actual) / 5


def test_preaggregated_counts_of_dense_pois_match_brute_force(
    either_spark, monkeypatch
):
    monkeypatch.setattr(places, "_FEW_PAIRS", 0)
    rng = random.Random(10)
    radius_deg = math.degrees(500 / 6_371_009)
    shops = [
        (rng.gauss(0, sigma), rng.gauss(0, sigma))
        for sigma in [2e-4] * 900 + [5e-3] * 99
    ]
    sites = [
        (rng.uniform(-0.005, 0.005), rng.uniform(-0.005, 0.005)) for _ in range(80)
    ]
    shops.append((sites[0][0] + radius_deg, sites[0][1]))
    pois = [
        place(poi_id, *position, shop="books") for poi_id, position in enumerate(shops)
    ]
    result_df = places.surroundings(
        make_df(either_spark, sites, "latitude double, longitude double"),
        make_df(
            either_spark,
            [*pois, park(-1, make_rectangle(-0.01, 0.01, -0.01, 0.01))],
            "pois",
        ),
    )

    def count_nearby_shops(lat, lon):
        lon_radius = radius_deg / math.cos(math.radians(lat))
        return sum(
            lat - radius_deg <= y <= lat + radius_deg and abs(x - lon) <= lon_radius
            for y, x in shops
        )

    actual = collect_sorted(
        result_df,
        "latitude",
        "longitude",
        "nearby_shops_count",
        "nearby_parks_area_sqm",
    )
    expected_area = pytest.approx((0.02 / radius_deg * 500) ** 2)
    assert actual == [
        (*site, count_nearby_shops(*site), expected_area) for site in sorted(sites)
    ]


def test_prefilter_keeps_intersecting_boxes_and_drops_distant_ones(either_spark):
    rng = random.Random(11)

    def make_random_box(size):
        south = rng.uniform(-2 * size, size)
        west = rng.uniform(-2 * size, size)
        return south, south + size, west, west + rng.choice([0, size])

    nearby_boxes = [
        make_random_box(2.0**exponent) for exponent in range(-9, 9) for _ in range(30)
    ]
    boxes = [
        (i, *bounds) for i, bounds in enumerate([(0.5, 0.5, 0.0, 0.0), *nearby_boxes])
    ]
    boxes = make_df(
        either_spark,
        boxes,
        "id int, " + ", ".join(f"{column} double" for column in BBOX_COLUMNS),
    )
    window_schema = "south double, north double, west double, east double"
    windows_df = make_df(
        either_spark, [make_random_box(0.001) for _ in range(5)], window_schema
    )
    filtered_df = prefilter_boxes(boxes, windows_df, "id")
    assert (
        collect_sorted(box_join(filtered_df, windows_df, "id"))
        == collect_sorted(box_join(boxes, windows_df, "id"))
        != []
    )
    assert (0,) not in collect_sorted(filtered_df, "id")


def test_rebalancing_moves_match_reference_when_bike_exceeds_task_size_limit(
    strained_spark, awkward_dir
):
    moves_df = get_jobs()["bike_rebalancing_moves"](strained_spark, awkward_dir)
    assert "_number" in get_executed_plan(moves_df)
    assert_matches_reference(moves_df, "bike_rebalancing_moves", awkward_dir)


@pytest.fixture
def scattered():
    """Return city-wide, densely clustered, duplicate, antimeridian and polar coordinates."""
    rng = random.Random(4)
    return [
        *((rng.gauss(42.3, 0.03), rng.gauss(-71.1, 0.04)) for _ in range(120)),
        *((rng.gauss(42.3, 1e-4), rng.gauss(-71.1, 1e-4)) for _ in range(60)),
        *[(42.3085, -71.1)] * 20,
        *[(0.0, 179.999), (0.0, -179.999), (89.999, 0.0), (89.999, 180.0)],
    ]


def test_aggregate_within_radius_matches_brute_force(either_spark, scattered):
    rows = [(*position, i) for i, position in enumerate(scattered)]
    points_df = make_df(
        either_spark, rows, "latitude double, longitude double, value int"
    )
    expected = set()
    for position in scattered:
        nearby_values = [
            i for i, other in enumerate(scattered) if distance_km(position, other) <= 1
        ]
        expected.add((*position, len(nearby_values), sum(nearby_values)))
    result_df = aggregate_within_radius(points_df, "value", 1.0).drop(
        "cube", "cubes_reached"
    )
    assert collect_sorted(result_df) == sorted(expected)


def test_nearest_neighbor_handles_ties_and_distant_points(either_spark, scattered):
    evenly_spaced = [(-30.0, 10.0), (-30.0, 10.5), (-30.0, 9.5)]
    rows = [
        (f"{i:03}", *position)
        for i, position in enumerate([*scattered, *evenly_spaced])
    ]
    rows.append(("far", -60.0, 100.0))
    points_df = make_df(
        either_spark, rows, "name string, latitude double, longitude double"
    )

    def find_nearest(point):
        return min(
            (round(distance_km(point[1:], row[1:]), 6), row[0])
            for row in rows
            if row != point
        )

    actual = collect_sorted(
        with_nearest_neighbor(points_df, "name"), "name", "nearest_km", "nearest"
    )
    assert actual == [(row[0], *find_nearest(row)) for row in rows]


def test_service_areas_match_reference_components(spark, scattered):
    positions_by_name = {f"{i:03}": position for i, position in enumerate(scattered)}
    pairs = itertools.combinations(positions_by_name, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if distance_km(positions_by_name[a], positions_by_name[b]) <= 1
    ]
    stations_df = make_df(
        spark,
        [(name, *position, 1) for name, position in positions_by_name.items()],
        "station_name string, latitude double, longitude double, departure_count bigint",
    )
    actual = collect_sorted(
        network.find_service_areas(stations_df), "station_name", "area_name"
    )
    assert dict(actual) == reference_components(positions_by_name, edges)


@pytest.mark.parametrize(("sites", "page_size"), [(8, 2000), (12, 10), (500, 100)])
def test_spaced_site_selection_is_independent_of_page_size(
    spark, scattered, sites, page_size
):
    cells = [(i, *position, float(i // 3)) for i, position in enumerate(scattered)]
    expected_sites = []
    for cell in sorted(cells, key=lambda cell: (-cell[3], cell[0])):
        if len(expected_sites) < sites and all(
            distance_km(cell[1:3], site[1:3]) > 1 for site in expected_sites
        ):
            expected_sites.append(cell)
    schema = (
        "cell_id bigint, center_lat double, center_lon double, predicted_demand double"
    )
    result_df = select_spaced_sites(
        make_df(spark, cells, schema), sites, page_size=page_size
    )
    assert collect_sorted(result_df) == [
        (rank, *cell) for rank, cell in enumerate(expected_sites, start=1)
    ]
