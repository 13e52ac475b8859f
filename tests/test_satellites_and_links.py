"""Satellites and links: comparisons with SQL, results written out, and loads in any order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from vaultweave.operators.clusters import ZERO_UUID
from vaultweave.operators.links import found_links
from vaultweave.plans import vault_queries as Q
from vaultweave.plans.vault_load import ambiguous_rows, load_links, load_satellite, read_links, read_satellite, satellite_report

CASES = [
    (Q.load_order_satellite, Q.ORDER_SATELLITE_SQL),
    (Q.order_satellite_report, Q.SATELLITE_REPORT_SQL),
    (Q.load_shop_links, Q.SHOP_LINKS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base_dir, query, sql):
    assert_same_rows(query(spark, base_dir), sql, base_dir)


def at(hour):
    return None if hour is None else dt.datetime(2024, 1, 1, hour)


ROWS = [
    ("a", 1, at(1), "x"), ("a", 1, at(2), "y"), ("a", 1, None, "z"),       # the latest row counts
    ("a", 2, at(2), "y"), ("a", 2, at(2), "y"),                            # repeated, and no change
    ("a", 3, at(2), "Y"), ("a", 5, at(2), "y"),                            # case matters; back to an earlier state
    ("b", 1, None, None), ("b", 2, None, "p"), ("b", 2, None, "q"), ("b", 2, None, "r"), ("b", 3, None, None),  # ambiguous in session 2
    ("c", 4, at(3), "p"), ("c", 4, at(3), None), ("c", 4, at(1), "q"),     # null differs from text
]
VERSIONS = [("a", 1, 2, "y"), ("a", 3, 4, "Y"), ("a", 5, None, "y"), ("b", 1, None, None)]


def load(spark, root, rows, rule=None):
    df = spark.createDataFrame(rows, "gk string, ssn int, at timestamp_ntz, v string")
    load_satellite(spark, root, df, "gk", "ssn", "at", ["v"], rule)


def versions(spark, root):
    return sorted((tuple(r) for r in read_satellite(spark, root, "gk", "ssn", ["v"]).collect()), key=str)


@pytest.mark.parametrize("order", [[(1, 2, 3, 4, 5)], [(5, 3), (1,), (4, 2), (3,)]], ids=["at once", "late and repeated"])
def test_versions_do_not_depend_on_the_order_of_loads(spark, scratch_dir, order):
    for sessions in order:
        load(spark, scratch_dir, [r for r in ROWS if r[1] in sessions])
    assert versions(spark, scratch_dir) == sorted(VERSIONS, key=str)
    report = satellite_report(spark, scratch_dir, "gk", "ssn", ["v"])
    assert sorted(tuple(r) for r in report.collect()) == [(1, 2, 2, 0), (2, 2, 0, 1), (3, 2, 1, 0), (4, 1, 0, 1), (5, 1, 1, 0)]
    source = spark.createDataFrame(ROWS, "gk string, ssn int, at timestamp_ntz, v string")
    assert ambiguous_rows(spark, scratch_dir, source, "gk", "ssn").count() == 6


def test_a_session_loaded_again_replaces_itself(spark, scratch_dir):
    load(spark, scratch_dir, [])
    assert versions(spark, scratch_dir) == []
    load(spark, scratch_dir, [("a", 1, at(1), "x"), ("a", 2, at(1), "y")])
    load(spark, scratch_dir, [("a", 2, at(1), "y")], F.col("v") == "x")  # nothing of session 2 passes
    assert versions(spark, scratch_dir) == [("a", 1, None, "x")]


def test_links_wait_for_their_ends(spark, scratch_dir):
    keys = lambda *gks: spark.createDataFrame([(k,) for k in gks], "gk string")
    found = lambda *rows: found_links(spark.createDataFrame(rows, "ssn int, own string, other string"), "l", "own", "other")
    stored = lambda: sorted(tuple(r)[1:] for r in read_links(spark, scratch_dir).collect())
    load_links(spark, scratch_dir, found((5, "a", "x"), (4, "a", "x"), (5, "a", "y"), (5, "b", "x"), (5, "b", "y"), (5, "a", None), (5, "a", ZERO_UUID)),
               keys("a", "a"), keys("x"))
    assert stored() == [("a", "x", 4, None), ("a", "y", 5, "to"), ("b", "x", 5, "from"), ("b", "y", 5, "both")]
    # A late session brings a known link, and another key has arrived since.
    load_links(spark, scratch_dir, found((2, "a", "x"), (7, "b", "y")), keys("a"), keys("x", "y"))
    assert stored() == [("a", "x", 2, None), ("a", "y", 5, None), ("b", "x", 5, "from"), ("b", "y", 5, "from")]
