"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``<job>.sql`` file beside the job code reads the input tables by name and
returns the job's rows; tests run it on DuckDB and compare with the Spark job.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def reference_sql(job: str) -> str:
    with open(os.path.join(_HERE, f"{job}.sql"), encoding="utf-8") as fh:
        return fh.read()
