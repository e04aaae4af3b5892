"""DuckDB statements that state what analyses return, kept as ``sql/<query>.sql``.

Each statement reads the stored tables as views named after them
(``person_records``, ``extract_batches``, ...). They are written
independently of the Spark code and state the expected results the tests check.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text for every statement in the ``sql`` folder."""
    folder = resources.files("surveyframe.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
