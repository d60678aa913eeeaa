"""Period-over-period growth rates.

Growth between two periods needs both values of an entity side by side.  A
grouped conditional maximum aligns two chosen periods in one scan and one
shuffle; for all consecutive periods, the entity series already holds each
entity's values in period order, so each point is paired with its predecessor
by array position, with no window and no self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.functions.numeric import round_ratio
from panelframe.operators import series as S

CODE, YEAR, VALUE = S.CODE, S.YEAR, S.VALUE


def growth_percent(base, target):
    """``round(100 * (target - base) / base, 2)``, half away from zero.

    Null when the base is zero or either value is null.
    """
    return round_ratio((target - base) * F.lit(100), base)


def period_growth(fact: DataFrame, base: int, target: int) -> DataFrame:
    """Growth from ``base`` to ``target`` per entity with usable values in both.

    Columns: ``country_code``, ``v<base>``, ``v<target>``, ``growth_percent``.
    A zero or null base, or a null target, gives no row.  Repeated rows need no
    removal: the maximum of copies is the value.
    """
    v0, v1 = f"v{base}", f"v{target}"
    aligned = (fact.filter(F.col(YEAR).isin(base, target))
               .groupBy(CODE)
               .agg(F.max(F.when(F.col(YEAR) == base, F.col(VALUE))).alias(v0),
                    F.max(F.when(F.col(YEAR) == target, F.col(VALUE))).alias(v1)))
    usable = F.col(v0).isNotNull() & (F.col(v0) != 0) & F.col(v1).isNotNull()
    return (aligned.filter(usable)
            .select(CODE, v0, v1, growth_percent(F.col(v0), F.col(v1)).alias("growth_percent")))


def consecutive_growth(series_df: DataFrame) -> DataFrame:
    """Growth into every period whose immediately preceding period is usable.

    Input: entity series (``entity_series``), other columns kept.  One row per
    entity and period ``y`` with a value in ``y`` and a non-null, non-zero value
    in ``y - 1``; a gap year gives no row.
    """
    others = [c for c in series_df.columns if c != S.SERIES]
    pairs = F.transform(
        F.col(S.SERIES),
        lambda p, i: F.struct(p[YEAR].alias(YEAR), p[VALUE].alias("v"),
                              F.get(F.col(S.SERIES), i - 1).alias("prev")))
    points = series_df.select(*others, F.explode(pairs).alias("_p")).select(
        *others, F.col(f"_p.{YEAR}").alias(YEAR), F.col("_p.v").alias("v"),
        F.col(f"_p.prev.{YEAR}").alias("_prev_year"), F.col(f"_p.prev.{VALUE}").alias("_prev_v"))
    usable = ((F.col("_prev_year") == F.col(YEAR) - 1) & F.col("v").isNotNull()
              & F.col("_prev_v").isNotNull() & (F.col("_prev_v") != 0))
    return (points.filter(usable)
            .select(*others, YEAR,
                    growth_percent(F.col("_prev_v"), F.col("v")).alias("growth_percent")))
