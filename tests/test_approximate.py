"""Approximate summaries against brute-force answers, and collation-ordered crossings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from panelframe.operators.quality import distinct_by
from panelframe.plans import crossings, quality, summaries
from panelframe.sources.tables import load_panel

from tests.conftest import data_root
from tests.panels import write_panel


def test_distinct_estimate_is_exact_for_small_groups_and_close_for_large(spark):
    # Group 1 repeats few values many times; group 2 holds 5,000 distinct values.
    rows = [(1, i % 7) for i in range(3000)] + [(2, i) for i in range(5000)] + [(2, 3)] * 50
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: r.estimate for r in distinct_by(df, "g", "v").collect()}
    assert got[1] == 7
    assert abs(got[2] - 5000) <= 0.05 * 5000


def test_reporting_codes_match_exact_counts(spark):
    d = f"{data_root()}/sf0.01"
    got = {r.year: r.reporting_codes
           for r in quality.approx_distinct_codes_by_year(spark, d).collect()}
    exact = {r.year: r.n for r in load_panel(spark, d).per_capita
             .filter(F.col("gdp_per_capita").isNotNull())
             .groupBy("year").agg(F.count_distinct("country_code").alias("n")).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        if n < 1000:
            assert got[year] == n
        else:
            assert abs(got[year] - n) <= 0.05 * n


def test_approximate_median_rank_is_close_to_the_middle(spark):
    d = f"{data_root()}/sf0.01"
    got = {r.continent_name: (r.n_values, r.median_gdp)
           for r in summaries.continent_median_gdp_approx(spark, d).collect()}
    values = (summaries.enriched(load_panel(spark, d), 2012)
              .filter(F.col("gdp_per_capita").isNotNull())
              .groupBy("continent_name")
              .agg(F.sort_array(F.collect_list("gdp_per_capita")).alias("vs")).collect())
    assert set(got) == {r.continent_name for r in values}
    for r in values:
        n, median = got[r.continent_name]
        assert n == len(r.vs)
        ranks = [i + 1 for i, v in enumerate(r.vs) if v == median]
        assert ranks, "the median must be one of the continent's values"
        assert min(abs(k - 0.5 * n) for k in ranks) <= 0.01 * n + 1


def test_collation_orders_accented_letters_beside_their_base_letter(spark, scratch):
    # Made-up names: under code-point order 'é' sorts after 'f'; under the
    # linguistic collation it sorts between 'e' and 'f'.
    d = write_panel(spark, scratch,
                    countries=[("A", "Xfab"), ("B", "Xéab"), ("C", "Xdab")],
                    continent_map=[("A", "AR"), ("B", "AR"), ("C", "AR")],
                    per_capita=[("A", 2009, 10), ("B", 2009, 10), ("C", 2009, 10)])
    collated = crossings.first_crossing_server_collation(spark, d, threshold=15).collect()
    by_code_point = crossings.first_crossing_range(spark, d, threshold=15).collect()
    assert [(r.country_code, r.running_total) for r in collated] == [("B", "$20.00")]
    assert [r.country_code for r in by_code_point] == ["A"]


def test_collation_lets_case_variants_share_one_total(spark, scratch):
    d = write_panel(spark, scratch,
                    countries=[("A", "XFAB"), ("B", "xfab"), ("C", "Xdab")],
                    continent_map=[("A", "AR"), ("B", "AR"), ("C", "AR")],
                    per_capita=[("A", 2009, 10), ("B", 2009, 10), ("C", 2009, 10)])
    rows = crossings.first_crossing_server_collation(spark, d, threshold=15).collect()
    assert [(r.country_code, r.running_total) for r in rows] == [("A", "$20.00")]
    assert Decimal(rows[0].gdp_per_capita.lstrip("$")) == Decimal("10.00")


def test_dispersion_is_exact_where_stated_and_quartiles_are_close(spark):
    d = f"{data_root()}/sf0.01"
    got = {(r.continent_name, r.year): r
           for r in summaries.continent_value_dispersion(spark, d).collect()}
    values = (summaries.enriched(load_panel(spark, d))
              .filter(F.col("gdp_per_capita").isNotNull())
              .groupBy("continent_name", "year")
              .agg(F.sort_array(F.collect_list("gdp_per_capita")).alias("vs")).collect())
    assert set(got) == {(r.continent_name, r.year) for r in values}
    for r in values:
        row, vs, n = got[(r.continent_name, r.year)], r.vs, len(r.vs)
        assert (row.n_values, row.min_gdp, row.max_gdp) == (n, vs[0], vs[-1])
        if n > 1:
            mean = sum(float(v) for v in vs) / n
            sd = (sum((float(v) - mean) ** 2 for v in vs) / (n - 1)) ** 0.5
            assert abs(row.stddev_gdp - sd) <= 1e-6 * max(1.0, sd)
        for q, value in ((0.25, row.q1_gdp), (0.75, row.q3_gdp)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
        assert row.iqr_gdp == row.q3_gdp - row.q1_gdp
