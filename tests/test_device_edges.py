"""Registry edge cases on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from lampkit import schemas
from lampkit.operators import devices

D = dt.datetime


def _registry(spark):
    return spark.createDataFrame([("a", "A", "North", 0.0, 10.0, "active", D(2025, 1, 1), D(2025, 1, 1), "{}"),
                                  ("b", "B", None, None, None, "maintenance", D(2025, 1, 1), D(2025, 1, 1), None)],
                                 schemas.DEVICES)


def _requests(spark):
    rows = [
        (1, "c", "update", D(2025, 2, 1), ["name"], "early", None, None, None, None, None),      # before c exists
        (2, "c", "register", D(2025, 2, 2), None, "C", "South", 1.0, 2.0, None, None),
        (3, "c", "register", D(2025, 2, 3), None, "C2", None, None, None, "inactive", None),     # again: no effect
        (4, "a", "register", D(2025, 2, 4), None, "A2", None, None, None, None, None),          # known id
        (5, "a", "update", D(2025, 2, 5), ["location_name", "bogus"], None, None, None, None, None, None),
        (6, "c", "update", D(2025, 2, 6), ["status"], None, None, None, None, "maintenance", None),
        (7, "zz", "update", D(2025, 2, 7), ["name"], "ghost", None, None, None, None, None),     # unknown id
    ]
    return spark.createDataFrame(rows, schemas.DEVICE_REQUESTS)


def test_register_inserts_once_with_default_status(spark):
    out = {r.id: r for r in devices.register_devices(_registry(spark), _requests(spark)).collect()}
    assert set(out) == {"a", "b", "c"}
    assert (out["c"].name, out["c"].status, out["c"].created_at) == ("C", "active", D(2025, 2, 2))
    assert out["a"].name == "A"


def test_update_sets_named_fields_even_to_null(spark):
    out = {r.id: r for r in devices.update_devices(_registry(spark), _requests(spark)).collect()}
    assert set(out) == {"a", "b"}
    assert (out["a"].location_name, out["a"].name, out["a"].updated_at) == (None, "A", D(2025, 2, 5))
    assert out["b"].updated_at == D(2025, 1, 1)


def test_upsert_applies_updates_only_after_registration(spark):
    out = {r.id: r for r in devices.apply_device_requests(_registry(spark), _requests(spark)).collect()}
    assert (out["c"].name, out["c"].status, out["c"].updated_at) == ("C", "maintenance", D(2025, 2, 6))
    assert "zz" not in out


def test_bounds_count_zero_coordinates(spark):
    b = devices.fleet_bounds(_registry(spark)).first()
    assert (b.min_latitude, b.max_latitude, b.located_devices) == (0.0, 0.0, 1)
    empty = devices.fleet_bounds(_registry(spark).limit(0)).first()
    assert (empty.located_devices, empty.min_latitude) == (0, None)
