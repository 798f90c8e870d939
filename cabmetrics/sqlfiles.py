"""Reference SQL kept beside the code it describes.

Each ``<subpackage>/sql/<name>.sql`` file states, in DuckDB SQL over the
input tables registered as views under their names, what the job of the
same name returns.  The tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ("operators", "plans", "sources", "streaming")


def sql_names() -> list[str]:
    return sorted(p.stem for f in _FOLDERS for p in (_ROOT / f / "sql").glob("*.sql"))


def load_sql(name: str) -> str:
    for folder in _FOLDERS:
        path = _ROOT / folder / "sql" / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)
