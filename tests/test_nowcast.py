"""Leaders kept while values arrive equal those of the whole table; values are made up."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from panelframe import schemas
from panelframe.streaming import nowcast

from tests.test_streaming import _drop

ENTITIES = [("A", "a", "X"), ("B", "b", "X"), ("C", "c", "X"), ("D", "d", "Y")]
VALUES = {("A", 2001): 9, ("A", 2002): 3, ("B", 2001): 5, ("B", 2002): 5, ("C", 2002): 5, ("B", 2003): None,
          ("C", 2003): 1, ("D", 2001): 0, ("D", 2003): None, ("Z", 2001): 99}
LEADERS = {(2001, "X"): ("A", 9, False), (2002, "X"): ("B", 5, False), (2003, "X"): ("A", 3, True), (2004, "X"): ("C", 1, True),
           (2001, "Y"): ("D", 0, False), (2002, "Y"): ("D", 0, True)}


@pytest.mark.parametrize("order", ["forward", "backward", "shuffled"])
def test_any_order_of_arrival_gives_the_same_leaders(spark, scratch, order):
    rows = [(code, year, None if v is None else Decimal(v)) for (code, year), v in VALUES.items()]
    rows = {"forward": sorted(rows, key=lambda r: r[1]), "backward": sorted(rows, key=lambda r: -r[1]),
            "shuffled": random.Random(3).sample(rows, len(rows))}[order]
    entities = spark.createDataFrame(ENTITIES, "country_code string, country_name string, continent_name string")
    # Two files arrive before a stop, the third and a repeat of the first after it.
    for deliveries in ([rows[:4], rows[4:7]], [rows[7:] + rows[:2]]):
        for part in deliveries:
            _drop(spark, f"{scratch}/in", f"b{rows.index(part[0])}", part, schemas.PER_CAPITA)
        result = nowcast.nowcast_leaders(spark, f"{scratch}/in", entities, f"{scratch}/out", max_files_per_trigger=1)
    got = {(r.year, r.continent_name): (r.country_code, r.gdp_per_capita, r.estimated) for r in result.collect()}
    assert got == LEADERS


def test_the_log_holds_each_report_once(spark, scratch):
    entities = spark.createDataFrame(ENTITIES, "country_code string, country_name string, continent_name string")
    _drop(spark, f"{scratch}/in", "b0", [("A", 2001, Decimal(9)), ("A", 2001, Decimal(9)), ("D", 2002, None)], schemas.PER_CAPITA)
    nowcast.nowcast_leaders(spark, f"{scratch}/in", entities, f"{scratch}/out")
    assert spark.read.parquet(nowcast.versions.version_path(f"{scratch}/out/log", 0)).count() == 2
