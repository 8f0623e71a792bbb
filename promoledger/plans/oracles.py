"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``.sql`` file beside the jobs in ``promoledger/plans`` is named for the report it
computes and runs over the source tables registered as views under their
own names.  The tests compare every report with its SQL.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("promoledger.plans")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out
