"""Joining the fact to entity names and groups.

``countries`` and the bridge grow with the data, so they are joined by
shuffling on the entity code.  ``continents`` is a fixed lookup and is
broadcast once its size is checked, which also keeps the hot group (a third of
all entities may share one) out of any single join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.operators import series as S
from panelframe.operators.cleaning import keep_lowest

CODE = "country_code"

BROADCAST_ROW_LIMIT = 100_000
"""Largest lookup table that is broadcast to every executor."""


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The count stops reading at ``max_rows + 1`` rows.  Past the limit the
    table is joined by a shuffle and adaptive execution picks the strategy.
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows, reading at most one more."""
    return df.limit(max_rows + 1).count() <= max_rows


def entity_dimension(countries: DataFrame, clean_map: DataFrame,
                     continents: DataFrame) -> DataFrame:
    """One row per entity that is both named and mapped: code, name and group.

    ``clean_map`` holds one row per code (see ``keep_lowest``).  The result is
    partitioned by code, ready to join an entity-keyed fact.
    """
    return (countries.join(clean_map, CODE)
            .join(bounded_broadcast(continents), "continent_code")
            .select(CODE, "country_name", "continent_code", "continent_name"))


def panel_entities(panel) -> DataFrame:
    """``entity_dimension`` of a loaded panel, with the bridge cleaned."""
    return entity_dimension(panel.countries, keep_lowest(panel.continent_map),
                            panel.continents)


def enrich(fact: DataFrame, entities: DataFrame) -> DataFrame:
    """Distinct fact rows of named, mapped entities with name and group attached.

    Null values stay.  Repeats are removed before the join; the fact moves
    through one shuffle, keyed by entity.
    """
    joined = S.entity_series(fact).join(entities, CODE)
    return S.explode_series(joined).select(
        CODE, S.YEAR, S.VALUE, "country_name", "continent_code", "continent_name")
