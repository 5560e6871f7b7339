"""Reference SQL, one file per query, stating in plain SQL what the query returns.

The files run on DuckDB over the raw tables registered as views under their
names; the test suite compares each Spark query with its file.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql")) as fh:
        return fh.read()
