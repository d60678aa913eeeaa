"""Jobs that write: guarded writes, CSV exchange, validation and resumable runs."""

from __future__ import annotations

import os

import pytest

from panelframe import schemas
from panelframe.plans import jobs, quality

from tests.panels import money, write_panel


def test_clean_map_refuses_its_source_path(spark, scratch):
    d = write_panel(spark, scratch, countries=[("A", "Aa")],
                    continent_map=[("A", "BO"), ("A", "AR"), (None, "CE")], per_capita=[])
    raw = f"{d}/continent_map.parquet"
    with pytest.raises(ValueError):
        jobs.write_clean_map(spark, raw, raw)
    assert spark.read.parquet(raw).count() == 3
    clean = jobs.write_clean_map(spark, raw, f"{scratch}/clean")
    assert [tuple(r) for r in clean.collect()] == [("A", "AR")]


def test_export_refuses_existing_path(spark, scratch):
    df = spark.createDataFrame([(1, "a, b")], "n int, t string")
    lines = jobs.export_csv_lines(df, f"{scratch}/export")
    assert [r.line for r in lines.collect()] == ['1,"a, b"']
    with pytest.raises(FileExistsError):
        jobs.export_csv_lines(df, f"{scratch}/export")


def test_validation_quarantines_conflicts_and_bad_rows(spark, scratch):
    rows = [("A", 2001, 1), ("A", 2001, 1), ("A", 2002, 2), ("A", 2002, 3), ("B", 1800, 1),
            ("C", 2001, -4), ("D", 2001, None), (None, 2001, 5)]
    fact = spark.createDataFrame([(c, y, money(v)) for c, y, v in rows],
                                 "country_code string, year int, gdp_per_capita decimal(18,2)")
    good, bad, counts = quality.validate_fact(fact, f"{scratch}/validated")
    assert sorted((r.country_code, r.year) for r in good.collect()) == [("A", 2001), ("D", 2001)]
    reasons = sorted(((r.country_code, r.reason) for r in bad.collect()), key=repr)
    assert reasons == [("A", "conflicting_value"), ("A", "conflicting_value"),
                       ("B", "year_out_of_range"), ("C", "negative_value"), (None, "null_code")]
    assert counts == {"good_rows": 2, "bad_rows": 5}


def test_ingest_rejects_conflicting_fact_before_writing(spark, scratch):
    d = write_panel(spark, f"{scratch}/in", countries=[("A", "Aa")], continent_map=[],
                    per_capita=[("A", 2001, 1), ("A", 2001, 2)])
    with pytest.raises(ValueError):
        jobs.ingest_tables(spark, d, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_ingest_writes_fact_partitioned_without_repeats(spark, scratch):
    d = write_panel(spark, f"{scratch}/in", countries=[("A", "Aa")], continent_map=[("A", "AR")],
                    per_capita=[("A", 2001, 1), ("A", 2001, 1), ("A", 2002, None)])
    report = {r.table_name: (r.rows_read, r.rows_written)
              for r in jobs.ingest_tables(spark, d, f"{scratch}/out").collect()}
    assert report["per_capita"] == (3, 2)
    assert os.path.isdir(f"{scratch}/out/per_capita/year=2001")


def test_the_fact_is_shuffled_by_code_alone_when_ingested(spark, scratch, monkeypatch):
    plans, write = {}, jobs.files.write_new_parquet

    def planned(df, path, **options):
        plans[os.path.basename(path)] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, path, **options)

    monkeypatch.setattr(jobs.files, "write_new_parquet", planned)
    d = write_panel(spark, f"{scratch}/in", countries=[("A", "Aa")], continent_map=[], per_capita=[("A", 2001, 1)])
    jobs.ingest_tables(spark, d, f"{scratch}/out")
    assert plans["per_capita"].count("Exchange") == 1


def test_ingested_facts_are_grouped_after_the_shuffle_in_the_order_they_are_written(spark):
    fact = spark.createDataFrame([("A", 2001, money(1)), ("A", 2001, money(1)), ("B", 2001, money(0)), ("B", 2001, None)],
                                 schemas.PER_CAPITA)
    pairs = jobs._fact_pairs(fact)
    assert {(r.country_code, r.differ) for r in pairs.collect()} == {("A", False), ("B", True)}
    plan = pairs.sortWithinPartitions("year")._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):] and plan.count("Sort [") == 1


def test_run_reports_resumes_without_redoing_finished_reports(spark, scratch):
    d = write_panel(spark, f"{scratch}/in",
                    countries=[("A", "Aland"), ("B", "Bb")],
                    continent_map=[("A", "AR"), ("A", "BO"), ("B", "BO"), (None, "CE"), (None, "CE")],
                    per_capita=[("A", 2011, 10), ("A", 2012, 12), ("B", 2011, 5),
                                ("B", 2012, None), ("A", 2007, 3), ("A", 2009, 80000)])
    out = f"{scratch}/reports"
    first = {r.report_name: r.rows for r in jobs.run_reports(spark, d, out).collect()}
    stamp = os.path.getmtime(f"{out}/continent_leaders")
    again = {r.report_name: r.rows for r in jobs.run_reports(spark, d, out).collect()}
    assert first == again
    assert os.path.getmtime(f"{out}/continent_leaders") == stamp
    assert first["duplicate_map_codes"] == 2
    assert first["clean_continent_map"] == 2
    assert list(first) == jobs.REPORT_ORDER


def _csv_tables(folder, **changed):
    """Small CSV tables made up for the test."""
    tables = {
        "continents": "continent_code,continent_name\nNA,North Arvelia\nBO,Boreth\n",
        "countries": 'country_code,country_name\nA,"Aa, Republic of"\nB,"The ""Old"" Bb"\n',
        "continent_map": "country_code,continent_code\nA,NA\n,BO\n",
        "per_capita": "country_code,year,gdp_per_capita\nA,2011,1.50\nA,2011,1.50\nB,2012,\n",
        "claimed_leaders": 'rank,continent_name,country_code,country_name,avg_gdp_per_capita\n'
                           '1,Boreth,B,Bb,"$28,900.70"\n',
    } | changed
    os.makedirs(folder)
    for name, text in tables.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(text)
    return folder


def test_csv_tables_are_ingested_like_parquet(spark, scratch):
    out = f"{scratch}/tables"
    report = jobs.ingest_csv_tables(spark, _csv_tables(f"{scratch}/csv"), out)
    assert {r.table_name: (r.rows_read, r.rows_written) for r in report.collect()} == {
        "continents": (2, 2), "countries": (2, 2), "continent_map": (2, 2), "per_capita": (3, 2),
        "claimed_leaders": (1, 1)}
    read = lambda name: sorted(map(tuple, spark.read.parquet(f"{out}/{name}").collect()), key=repr)
    assert read("countries") == [("A", "Aa, Republic of"), ("B", 'The "Old" Bb')]
    assert read("continent_map") == [("A", "NA"), (None, "BO")]
    assert read("claimed_leaders") == [(1, "Boreth", "B", "Bb", "$28,900.70")]
    fact = spark.read.parquet(f"{out}/per_capita").select("country_code", "year", "gdp_per_capita")
    assert sorted(map(tuple, fact.collect())) == [("A", 2011, money("1.50")), ("B", 2012, None)]


def test_delivered_text_is_kept_exactly_and_counted(spark, scratch):
    countries = 'country_code,country_name\nNA,"Aa,\n ""Old"" "\nB,""\nC,\nD,É🙂\n'
    out = f"{scratch}/tables"
    report = jobs.ingest_csv_tables(spark, _csv_tables(f"{scratch}/csv", countries=countries), out)
    found = {r.table_name: tuple(r)[1:] for r in report.collect()}
    assert found["countries"] == (4, 4, 1, 5 + 11 + 2)
    assert found["per_capita"] == (3, 2, 1, 2)
    assert sorted(map(tuple, jobs.ingested_table(spark, out, "countries").collect()), key=repr) == sorted(
        [("NA", 'Aa,\n "Old" '), ("B", ""), ("C", None), ("D", "É🙂")], key=repr)


def test_a_load_that_stops_between_tables_publishes_none(spark, scratch, monkeypatch):
    write, written = jobs.files.write_new_parquet, []

    def stop_at_third(df, path, **options):
        written.append(path)
        if len(written) == 3:
            raise OSError("made-up failure")
        return write(df, path, **options)

    monkeypatch.setattr(jobs.files, "write_new_parquet", stop_at_third)
    with pytest.raises(OSError):
        jobs.ingest_csv_tables(spark, _csv_tables(f"{scratch}/csv"), f"{scratch}/tables")
    assert os.path.exists(written[0])
    with pytest.raises(FileNotFoundError):
        jobs.ingested_table(spark, f"{scratch}/tables", "continents")


@pytest.mark.parametrize("fact", [
    "country_code,year,gdp_per_capita\nA,2011,1.505\n",
    "country_code,year,gdp_per_capita\nA,2011,\"1,000.50\"\n",
    "country_code,year,gdp_per_capita\nA,2011,1.50,\n",
    "country_code,year,gdp_per_capita\n\"A\"x,2011,1.50\n",
    "country_code,year,gdp_per_capita\n,2011,1.50\n",
    "country_code,year,gdp_per_capita\nA,2011,-1.50\nA,2011,-2.50\n",
    "country_code,year,gdp_per_capita\nA,2011,1.50\nA,2011,\n",
    "country_code,gdp_per_capita,year\nA,1.50,2011\n",
    "country_code,year,gdp_per_capita\nA,soon,1.50\n",
    "country_code,year,gdp_per_capita\nA,2011,1.50\nA,2011,2.50\n",
])
def test_csv_ingest_stops_before_it_writes(spark, scratch, fact):
    with pytest.raises(Exception):
        jobs.ingest_csv_tables(spark, _csv_tables(f"{scratch}/csv", per_capita=fact), f"{scratch}/tables")
    assert not os.path.exists(f"{scratch}/tables")


def test_reports_share_one_computation_of_averages(spark, scratch, monkeypatch):
    calls, ranked = [], jobs.leaders.ranked_entities
    monkeypatch.setattr(jobs.leaders, "ranked_entities", lambda panel: calls.append(1) or ranked(panel))
    d = write_panel(spark, f"{scratch}/in", countries=[("A", "Aa")], continent_map=[("A", "AR")], per_capita=[("A", 2001, 1)])
    reports = jobs._question_reports(jobs.load_panel(spark, d))
    assert not calls
    assert reports["continent_leaders"]().count() == reports["reconcile_claimed_leaders"]().count() == 1
    assert len(calls) == 1
