"""DuckDB SQL stating what the jobs return, used to test them.

Each ``<job>.sql`` file holds one query over the raw input tables
(registered as views under their names).  Shared building blocks -- typed
readers, staging, dimensions and facts -- live in ``_common.sql`` as CTEs
and are prepended to every query.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def common_ctes() -> str:
    return (_HERE / "_common.sql").read_text(encoding="utf-8").strip()


def expected_result_queries() -> dict[str, str]:
    """Job name -> complete DuckDB query."""
    prefix = common_ctes()
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        body = path.read_text(encoding="utf-8").strip().rstrip(";")
        out[path.stem] = f"{prefix}\n{body}"
    return out
