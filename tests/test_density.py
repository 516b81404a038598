"""Hot spots against a plain search over all pairs of events."""

import numpy as np
import pytest

from occurlab.operators import density
from occurlab.operators.components import connected_components
from occurlab.operators.density import area_summary, dense_areas
from occurlab.plans import discovery


def plain_areas(ids, lat, lon, radius=10.0, least=5):
    phi, theta = np.radians(np.array(lat, float)), np.radians(np.array(lon, float))
    half = (np.sin((phi[:, None] - phi) / 2) ** 2
            + np.cos(phi[:, None]) * np.cos(phi) * np.sin((theta[:, None] - theta) / 2) ** 2)
    gap = 2 * 6371.0 * np.arcsin(np.sqrt(np.clip(half, 0, 1)))
    near = gap <= radius + 1e-7
    dense = near.sum(axis=1) >= least
    name, rows = {}, {}
    for start in sorted(np.flatnonzero(dense), key=lambda i: ids[i]):
        todo = [] if start in name else [start]
        while todo:
            event = todo.pop()
            if event not in name:
                name[event] = ids[start]
                todo += list(np.flatnonzero(near[event] & dense))
    for i in range(len(ids)):
        if dense[i]:
            rows[ids[i]] = (name[i], True)
        elif (near[i] & dense).any():
            best = min(np.flatnonzero(near[i] & dense), key=lambda j: (round(gap[i, j], 6), ids[j]))
            rows[ids[i]] = (name[best], False)
    return rows


def found_areas(spark, ids, lat, lon, **options):
    events = spark.createDataFrame([(i, float(a), float(o)) for i, a, o in zip(ids, lat, lon)],
                                   "ev_id string, latitude double, longitude double")
    rows = dense_areas(events, **options).collect()
    assert len(rows) == len({r.ev_id for r in rows})
    return {r.ev_id: (r.hot_spot, r.dense) for r in rows}


@pytest.mark.parametrize("centre", [(47.0, 8.0), (0.0, 180.0), (90.0, 0.0), (-89.95, 40.0)])
def test_areas_equal_a_plain_search(spark, centre):
    rng = np.random.default_rng(int(abs(centre[0])))
    n = 400
    lat = centre[0] + rng.normal(0, 0.35, n)
    over = np.abs(lat) > 90
    lat[over] = np.sign(lat[over]) * 180 - lat[over]
    lon = centre[1] + rng.normal(0, 0.35, n) * (1 if abs(centre[0]) < 80 else 400)
    lon = (lon + 180) % 360 - 180
    lat[50:90], lon[50:90] = lat[0], lon[0]  # many events at one place
    ids = [f"e{i:04d}" for i in rng.permutation(n)]
    expected = plain_areas(ids, lat, lon)
    assert found_areas(spark, ids, lat, lon) == expected
    assert len({spot for spot, _ in expected.values()}) >= 2


def test_a_chain_is_one_area_and_the_radius_counts_as_near(spark):
    step = 10.0 / 6371.0 * 180 / np.pi  # ten kilometres along a meridian
    lat = [i * step for i in range(12)]
    ids = [f"e{i:02d}" for i in range(12)]
    assert found_areas(spark, ids, lat, [5.0] * 12, least_events=3) == (
        {i: ("e01", True) for i in ids[1:-1]} | {"e00": ("e01", False), "e11": ("e01", False)})
    assert found_areas(spark, ids, lat, [5.0] * 12, least_events=4) == {}


def test_cells_of_a_covered_area_are_joined_without_comparing_them(spark):
    points = [(f"{i}-{j}", 47.0 + i * 0.005, 8.0 + j * 0.007) for i in range(60) for j in range(60)]
    events = spark.createDataFrame(points, "ev_id string, latitude double, longitude double")
    blocks = density._positions(events, "ev_id", "latitude", "longitude", 10.0 / 3 ** 0.5).select("cell", "fine")
    cells = blocks.select("cell").distinct().count()
    joined = connected_components(density._shared_links(blocks)).collect()
    assert cells > 30 and len(joined) == cells - 1 and len({r.component for r in joined}) == 1


def test_events_without_a_position_and_empty_tables(spark):
    schema = "ev_id string, latitude double, longitude double"
    rows = [("a", None, 1.0), ("b", 1.0, None)] + [(c, 1.0, 1.0) for c in "cdefg"]
    events = spark.createDataFrame(rows, schema)
    assert sorted(map(tuple, dense_areas(events).collect())) == [(c, "c", True) for c in "cdefg"]
    assert dense_areas(events.limit(0)).count() == 0


def test_hot_spots_of_the_master_table(spark, sf_dir):
    events = discovery.distinct_events(spark, sf_dir, "latitude", "longitude").toPandas()
    rows = discovery.accident_hot_spots(spark, sf_dir)
    found = {r.ev_id: (r.hot_spot, r.dense) for r in rows.collect()}
    assert found == plain_areas(list(events.ev_id), events.latitude, events.longitude)


def test_summary_gives_the_centre_across_longitude_180(spark):
    events = spark.createDataFrame([("a", 0.0, 179.9), ("b", 0.0, -179.9)],
                                   "ev_id string, latitude double, longitude double")
    members = spark.createDataFrame([("a", "a", True), ("b", "a", False)], "ev_id string, hot_spot string, dense boolean")
    row = area_summary(members, events).first()
    assert abs(row.latitude) < 1e-9 and abs(abs(row.longitude) - 180) < 1e-9
    assert (row.events, row.dense_events) == (2, 1)
