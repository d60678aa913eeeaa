"""Tiny panels written to a scratch folder, for end-to-end report tests.

The entity names and values are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from panelframe import schemas

CONTINENTS = [("AR", "Arvelian Coast"), ("BO", "Boreth Plains"), ("CE", "Cendral Reach"),
              ("VE", "Velsk Highlands")]


def money(v):
    return None if v is None else Decimal(str(v))


def write_panel(spark, folder, countries, continent_map, per_capita,
                continents=CONTINENTS, claims=()):
    tables = {
        "continents": continents,
        "countries": countries,
        "continent_map": continent_map,
        "per_capita": [(c, y, money(v)) for c, y, v in per_capita],
        "claimed_leaders": list(claims),
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1) \
            .write.parquet(f"{folder}/{name}.parquet")
    return folder
