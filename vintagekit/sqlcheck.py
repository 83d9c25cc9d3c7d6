"""Plain-SQL statements of what several jobs compute, for cross-checking.

Each ``.sql`` file beside an operator or plan module is one SELECT over the
raw tables (named as in the lake: ``bronze_observations``, ``series_measures``
and so on). A first line ``-- uses: a, b`` names other statements it builds
on; ``statement`` inlines those as common table expressions, so every result
is one self-contained query any SQL engine with DuckDB's dialect can run.
Tests run these statements and compare them with the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ("operators", "plans", "streaming", "sources")


@cache
def _files() -> dict[str, Path]:
    found: dict[str, Path] = {}
    for folder in _FOLDERS:
        for path in sorted((_ROOT / folder).glob("*.sql")):
            found[path.stem] = path
    return found


def _parse(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text()
    uses: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line[len("-- uses:") :].split(",") if u.strip()]
            break
    return uses, text.strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    uses, _ = _parse(name)
    for dep in uses:
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def names() -> list[str]:
    return sorted(_files())


def statement(name: str) -> str:
    """The named statement with everything it uses inlined."""
    order: list[str] = []
    _order(name, order)
    deps = order[:-1]
    body = _parse(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_parse(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
