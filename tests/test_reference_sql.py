"""Every report with reference SQL returns exactly what the SQL returns, on the
smallest data set and on a copy of the tables with nulls, repeated rows and
repeated keys."""

from __future__ import annotations

import pytest

from panelframe.plans import (cleanup, crossings, dynamics, growth, jobs, leaders, levels, memberships,
                              quality, reference_sql, reference_sql_names, summaries)
from panelframe.streaming import jobs as streaming
from panelframe.streaming import nowcast

from tests.conftest import data_root
from tests.oracle import assert_same_rows

REPORTS = {}
for module in (cleanup, crossings, dynamics, growth, jobs, leaders, levels, memberships, quality, summaries, streaming, nowcast):
    for name in reference_sql_names():
        if hasattr(module, name):
            REPORTS[name] = getattr(module, name)

ORDERED = {"duplicate_map_codes", "watched_entity_history"}


def test_every_reference_sql_has_a_report():
    assert sorted(REPORTS) == reference_sql_names()


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_report_matches_reference_sql(spark, name, data_set):
    data_dir = f"{data_root()}/{data_set}"
    df = REPORTS[name](spark, data_dir)
    assert_same_rows(df, data_dir, reference_sql(name), ordered=name in ORDERED)
