"""Streaming jobs survive a stop between batches and match the batch results."""

from __future__ import annotations

import os
import shutil
from decimal import Decimal

from panelframe import schemas
from panelframe.operators.cleaning import keep_lowest
from panelframe.streaming import jobs


def _drop(spark, folder, name, rows, schema):
    """Deliver one batch as a single Parquet file in the watched folder."""
    staged = f"{folder}-staging/{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    shutil.copy(f"{staged}/{part}", f"{folder}/{name}.parquet")


FACT_BATCHES = [
    [("A", 2001, Decimal("1.00")), ("A", 2001, Decimal("1.00")), ("B", 2001, None)],
    [("A", 2001, Decimal("1.00")), ("A", 2002, Decimal("2.00"))],
    [("C", 2001, Decimal("3.00")), ("B", 2001, None), ("A", 2000, Decimal("0.50"))],
]


def test_fact_ingest_resumes_without_loss_or_repeats(spark, scratch):
    src, table, ck = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ck"
    _drop(spark, src, "b0", FACT_BATCHES[0], schemas.PER_CAPITA)
    _drop(spark, src, "b1", FACT_BATCHES[1], schemas.PER_CAPITA)
    jobs.ingest_fact(spark, src, table, ck, max_files_per_trigger=1)
    # A stop, then a late file arrives and the job restarts from its checkpoint.
    _drop(spark, src, "b2", FACT_BATCHES[2], schemas.PER_CAPITA)
    result = jobs.ingest_fact(spark, src, table, ck, max_files_per_trigger=1)
    got = sorted((r.country_code, r.year, r.gdp_per_capita) for r in result.collect())
    want = sorted({row for batch in FACT_BATCHES for row in batch}, key=lambda r: (r[0], r[1]))
    assert got == sorted(want, key=lambda r: (r[0], r[1]))


def test_clean_map_upsert_matches_batch_cleanup_in_any_order(spark, scratch):
    batches = [[("A", "EU"), ("B", "NA")], [("A", "AF"), (None, "AS")], [("A", "EU"), ("C", "OR")]]
    expected = sorted(map(tuple, keep_lowest(spark.createDataFrame(
        [r for b in batches for r in b], schemas.CONTINENT_MAP)).collect()))
    for order in ([0, 1, 2], [2, 1, 0]):
        root = f"{scratch}/order{''.join(map(str, order))}"
        for i, b in enumerate(order):
            _drop(spark, f"{root}/src", f"b{i}", batches[b], schemas.CONTINENT_MAP)
            table = jobs.upsert_clean_map(spark, f"{root}/src", f"{root}/table", f"{root}/ck",
                                          max_files_per_trigger=1)
        assert sorted(map(tuple, table.collect())) == expected


def test_continent_totals_count_each_pair_once_across_restarts(spark, scratch):
    entities = spark.createDataFrame([("A", "Arvelian Coast"), ("B", "Boreth Plains"),
                                      ("C", "Boreth Plains")],
                                     "country_code string, continent_name string")
    src = f"{scratch}/src"
    for i, batch in enumerate(FACT_BATCHES):
        _drop(spark, src, f"b{i}", batch, schemas.PER_CAPITA)
        totals = jobs.continent_year_totals(spark, src, entities, f"{scratch}/t", f"{scratch}/ck",
                                            max_files_per_trigger=1)
    got = sorted(map(tuple, totals.collect()))
    assert got == [("Arvelian Coast", 2000, 1, Decimal("0.50")),
                   ("Arvelian Coast", 2001, 1, Decimal("1.00")),
                   ("Arvelian Coast", 2002, 1, Decimal("2.00")),
                   ("Boreth Plains", 2001, 1, Decimal("3.00"))]


def test_streams_read_tables_stored_as_one_file_or_as_a_folder_of_parts(spark, scratch):
    rows = [row for batch in FACT_BATCHES for row in batch]
    whole, parts = f"{scratch}/whole", f"{scratch}/parts"
    _drop(spark, whole, "per_capita", rows, schemas.PER_CAPITA)
    spark.createDataFrame(rows, schemas.PER_CAPITA).repartition(3).write.parquet(f"{parts}/per_capita.parquet")
    want = {(row[0], row[1]) for row in rows}
    for folder in (whole, parts):
        got = jobs.stream_per_capita_ingest(spark, folder, f"{folder}-out").collect()
        assert sorted((r.country_code, r.year) for r in got) == sorted(want)
        again = jobs.stream_per_capita_ingest(spark, folder, f"{folder}-out")
        assert again.count() == len(want)


def test_repeats_are_found_in_the_tables_and_not_in_state_held_in_memory(spark, scratch):
    entities = spark.createDataFrame([("A", "Arvelian Coast"), ("B", "Boreth Plains")],
                                     "country_code string, continent_name string")
    rows = [("A", 2001, Decimal("1.00")), ("A", None, Decimal("7.00")), ("B", 2001, None)]
    for i in range(2):  # the second file repeats the first
        _drop(spark, f"{scratch}/src", f"b{i}", rows, schemas.PER_CAPITA)
    for attempt in ("first", "after the progress was lost"):
        table = jobs.ingest_fact(spark, f"{scratch}/src", f"{scratch}/table", f"{scratch}/{attempt}", max_files_per_trigger=1)
        assert sorted(map(tuple, table.collect()), key=repr) == sorted(rows, key=repr)
    totals = jobs.continent_year_totals(spark, f"{scratch}/src", entities, f"{scratch}/t", f"{scratch}/ck", max_files_per_trigger=1)
    assert sorted(map(tuple, totals.collect()), key=repr) == sorted([
        ("Arvelian Coast", 2001, 1, Decimal("1.00")), ("Arvelian Coast", None, 1, Decimal("7.00")),
        ("Boreth Plains", 2001, 0, None)], key=repr)
    assert not os.path.exists(f"{scratch}/first/state") and not os.path.exists(f"{scratch}/ck/state")
