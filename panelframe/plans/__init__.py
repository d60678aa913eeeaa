"""Reports and jobs composed from the operators.

Each public function takes a session and the folder holding the panel tables
and returns a DataFrame.  Reports are lazy; jobs that write tables run their
writes before returning what they wrote, read back.  Reference SQL for a
report, where its result can be stated in SQL, sits beside it as
``<report>.sql`` and is used by the tests as an independent oracle.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of report ``name`` (over views named like the tables)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
