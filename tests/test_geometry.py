"""Check spatial operators against brute force, including dense clusters, polar points and the antimeridian."""

from decimal import Decimal
from math import asin, cos, floor, radians, sin, sqrt
from random import Random

import pytest

from nextshelf.functions.geo import EARTH_RADIUS_METRES, to_cartesian
from nextshelf.operators import density
from nextshelf.operators.neighbours import nearest_neighbours
from nextshelf.operators.polygons import find_containing_polygons
from nextshelf.sources.scratch import materialize
from tests.messy import make_boundary
from tests.support import assert_rows_equal


def haversine(point_a, point_b):
    (lat1, lon1), (lat2, lon2) = map(radians, point_a), map(radians, point_b)
    half_chord = sqrt(
        sin((lat2 - lat1) / 2) ** 2
        + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    )
    return floor(2 * EARTH_RADIUS_METRES * asin(min(1, half_chord)) + 0.5)


@pytest.fixture(scope="module")
def places():
    rng = Random(1)

    def sample_points(lat, lon, spread, count):
        offsets = (
            (rng.uniform(-spread, spread), rng.uniform(-spread, spread))
            for _ in range(count)
        )
        return [
            (round(lat + dlat, 6), round((lon + dlon + 180) % 360 - 180, 6))
            for dlat, dlon in offsets
        ]

    # A line of dense clusters, some just within 500 metres of the next and some just beyond.
    dense_clusters = [
        sample_points(20 + step * 0.0047, 30, 0.00012, 25) for step in range(8)
    ]
    coordinates = [
        *[(13.5, 100.5)] * 120,
        *sample_points(13.5, 100.5, 0.00005, 40),
        *sample_points(13.5, 100.5, 0.03, 250),
        *sample_points(-16, 180, 0.012, 50),
        *(
            (rng.choice([90, 89.999, 89.99]), rng.randrange(-180, 181))
            for _ in range(40)
        ),
        *(point for cluster in dense_clusters for point in cluster),
        (-60, 5),
    ]
    rng.shuffle(coordinates)
    return coordinates


@pytest.fixture(scope="module")
def distances(places):
    return [[haversine(point_a, point_b) for point_b in places] for point_a in places]


@pytest.fixture(scope="module")
def points(spark, places):
    rows = [
        (point_id, float(lat), float(lon)) for point_id, (lat, lon) in enumerate(places)
    ]
    coordinates_df = spark.createDataFrame(rows, "id long, lat double, lon double")
    return materialize(coordinates_df.select("id", to_cartesian().alias("point")))


@pytest.mark.parametrize("count, metres", [(20, 2000), (3, 600)])
def test_nearest_neighbours(points, distances, count, metres):
    expected = []
    for query_id, row in enumerate(distances):
        candidates = sorted(
            (dist, other_id)
            for other_id, dist in enumerate(row)
            if other_id % 3 and other_id != query_id
        )
        if neighbours := [
            other_id for dist, other_id in candidates[:count] if dist <= metres
        ]:
            expected.append((query_id, neighbours))
    assert_rows_equal(
        nearest_neighbours(points, points.filter("id % 3 > 0"), count, metres), expected
    )


@pytest.mark.parametrize("few_spots", [1000, 2])
def test_density_clusters(points, distances, monkeypatch, few_spots):
    monkeypatch.setattr(density, "FEW_SPOTS", few_spots)
    neighbourhoods = [
        {other_id for other_id, dist in enumerate(row) if dist <= 500}
        for row in distances
    ]
    core_ids = {
        point_id
        for point_id, neighbours in enumerate(neighbourhoods)
        if len(neighbours) >= 5
    }
    labels = {}
    for seed_id in sorted(core_ids):
        frontier = {seed_id} - labels.keys()
        while frontier:
            labels |= dict.fromkeys(frontier, seed_id)
            frontier = (
                set().union(*(neighbourhoods[point_id] for point_id in frontier))
                & core_ids - labels.keys()
            )
    expected = []
    for point_id, neighbours in enumerate(neighbourhoods):
        cluster_id = min(
            (labels[core_id] for core_id in neighbours & core_ids), default=None
        )
        kind = (
            "core"
            if point_id in core_ids
            else "noise" if cluster_id is None else "border"
        )
        expected.append((point_id, kind, cluster_id))
    assert {kind for _, kind, _ in expected} == {"core", "border", "noise"}
    assert_rows_equal(density.density_clusters(points, 500, 5), expected)


def test_point_in_polygon_includes_edges_and_excludes_concavities(spark):
    polygons = [
        (1, make_boundary((-2, -2), (-2, 2), (2, 2), (0, 0), (2, -2))),
        (2, make_boundary((-2, 2), (2, 6), (-2, 6), (2, 2))),
        (3, make_boundary((-9, -9), (9, 9))),
        (
            4,
            [
                *make_boundary((-9, -9), (9, -9), (0, 9)),
                {"lat": None, "lon": Decimal(0)},
            ],
        ),
        (5, None),
    ]
    expected = {
        ("-1", "0"): [1],
        ("0", "0"): [1],
        ("0.000001", "0"): [],
        ("0", "-1"): [1],
        ("1.333333", "1.333333"): [1],
        ("1.333334", "1.333333"): [],
        ("-2", "0.5"): [1],
        ("-2", "-2.000001"): [],
        ("2", "-3"): [],
        ("1", "2"): [1, 2],
        ("0", "4"): [2],
        ("0", "5"): [2],
        ("1", "4"): [],
    }
    points = [(i, Decimal(lat), Decimal(lon)) for i, (lat, lon) in enumerate(expected)]
    coordinate_schema = "lat decimal(9,6), lon decimal(9,6)"
    result_df = find_containing_polygons(
        spark.createDataFrame(points, f"id int, {coordinate_schema}"),
        spark.createDataFrame(
            polygons, f"outline_id int, boundary array<struct<{coordinate_schema}>>"
        ),
    )
    assert_rows_equal(
        result_df,
        [(i, area) for i, areas in enumerate(expected.values()) for area in areas],
    )
