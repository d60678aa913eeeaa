"""Audit reports on one small hand-worked panel, made up for the tests."""

from __future__ import annotations

import pytest

from panelframe.plans import cleanup, quality

from tests.panels import write_panel


@pytest.fixture
def panel(spark, scratch):
    """Repeated rows, null values, a year gap, a null code and codes without a country."""
    return write_panel(
        spark, scratch,
        countries=[("A", "Lume"), ("B", "LUME  "), ("C", "Lumé"), ("D", "Aa")],
        continent_map=[("A", "BO"), ("A", "AR"), ("B", "BO"), ("X", "BO"), (None, "CE")],
        per_capita=[("A", 2001, 1), ("A", 2001, 1), ("A", 2004, None), ("X", 2002, 5), ("X", 2002, 5),
                    ("X", 2003, None), ("Y", 2001, 0)])


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_audits_of_names_and_members(spark, panel):
    assert _rows(cleanup.entity_name_collisions(spark, panel)) == [("lume", 2, 2)]
    assert _rows(cleanup.continent_membership_counts(spark, panel)) == [
        ("AR", "Arvelian Coast", 1, 1), ("BO", "Boreth Plains", 2, 1),
        ("CE", "Cendral Reach", 0, 0), ("VE", "Velsk Highlands", 0, 0)]


def test_audits_of_the_fact(spark, panel):
    assert _rows(cleanup.orphan_fact_rows(spark, panel)) == [("X", 2, True), ("Y", 1, False)]
    assert _rows(quality.panel_completeness(spark, panel)) == [
        ("A", 2001, 2004, 2, 1, 2), ("X", 2002, 2003, 2, 1, 0), ("Y", 2001, 2001, 1, 0, 0)]
