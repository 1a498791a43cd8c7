"""Console predicates and JSON bodies as people and networks really send them; all made up for the test."""

from __future__ import annotations

import pytest
from fleetlens.sources.beta import parse_beta_pages
from fleetlens.sources.registry import default_vin_boundaries
from fleetlens.sources.snapshot import import_state_docs

STATE = "vin string, latitude double, longitude double, status string"
ROWS = [("5", 1.0, 2.0, None), ("ABC", -1.0, -2.0, "CRASHED")]
# Predicate, and the vehicles it matches; None where it must be refused.
PREDICATES = [("vin = 5", ["5"]), ("latitude > 0) or (longitude < 0", None), ("latitude < 0 -- south", ["ABC"]), ("status = 'CRASHED'", ["ABC"]), ("1 / 0 > 1", [])]


def test_only_whole_arrays_are_pages(spark):
    bodies = {'[{"vin":"a","vin":"b"}]': True, "[]": True, "[1] xyz": False, "[1][2]": False, "[1], null": False, '{"a":1}': False, "[1": False}
    pages = spark.createDataFrame([(i, b, 200) for i, b in enumerate(bodies)], "page_id int, body string, http_status int")
    assert [r.reason is None for r in parse_beta_pages(pages).orderBy("page_id").collect()] == list(bodies.values())


def test_only_whole_objects_are_state_documents(spark):
    docs = {'{"latitude":1.5}': 1.5, '{"latitude":1.5} x': None, '[{"latitude":1.5}]': None, '{"latitude":1.5},{}': None, '{"latitude":1.5': None}
    got = import_state_docs(spark.createDataFrame([(d, d) for d in docs], "vin string, doc string")).collect()
    assert {r.vin: r.latitude for r in got} == docs


def test_key_ranges_have_no_upper_number():
    for n in (1, 2, 36, 500):
        cuts = default_vin_boundaries(n)
        assert len(set(cuts)) == n - 1 and cuts == sorted(cuts)
