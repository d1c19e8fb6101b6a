"""Reference SQL (DuckDB dialect) stating what many queries return.

Each ``<query>.sql`` file beside the plan modules computes that query's
expected rows from the raw extracts, registered as views under their own
names, independently of the Spark code. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file of this package."""
    out = {}
    for item in resources.files("aftershock.plans").iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
