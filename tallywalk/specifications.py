"""Reference queries in plain DuckDB SQL that define each job's output, used as documentation and in tests.

A job's query is stored next to its code as ``sql/<job>.sql``. It references tables by name and may
use the CTEs defined in its package's ``sql/_terms.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_TERMS = {"streaming": ("plans/series", "plans/catalog")}


def specification(job: Callable) -> str | None:
    """Return the self-contained reference query for ``job``, or None if the job has no SQL equivalent."""
    package_dir = Path(inspect.getfile(job)).parent
    sql_path = package_dir / "sql" / f"{job.__name__}.sql"
    if not sql_path.exists():
        return None
    cte_dirs = [
        package_dir,
        *(
            Path(__file__).parent / subdir
            for subdir in _SHARED_TERMS.get(package_dir.name, ())
        ),
    ]
    ctes = [
        path.read_text("utf-8").strip()
        for p in cte_dirs
        if (path := p / "sql" / "_terms.sql").exists()
    ]
    query = sql_path.read_text("utf-8").strip()
    return (
        "WITH RECURSIVE\n" + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query}\n)"
        if ctes
        else query
    )
