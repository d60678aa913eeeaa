"""panelframe: cleanup and reporting on panel data with Spark DataFrames.

A panel holds one measure per entity and period (GDP per capita by country and
year), with entities mapped to groups (continents) through a bridge table that
may be dirty.  The library cleans the bridge, joins the fact to its dimensions
and computes growth rankings, shares, cohort histories, running totals,
leaderboards and audits.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own relational operators, so Catalyst plans and
distributes the work.
"""

__version__ = "0.1.0"
