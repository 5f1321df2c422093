"""Reference SQL kept beside the operators, used to test them on another engine.

Each ``<name>.sql`` file next to an operator or plan module states, in plain SQL over
the platform tables, what the query of that name returns for its default report
parameters. The statements keep the application's logical shape (join first, then
``COUNT(DISTINCT ...)``; correlated ``EXISTS``), so they check the Spark rewrite
independently.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("feewise.operators", "feewise.plans", "feewise.sources", "feewise.streaming")


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``; ``KeyError`` when no package has one."""
    for pkg in _PACKAGES:
        f = resources.files(pkg) / f"{name}.sql"
        if f.is_file():
            return f.read_text(encoding="utf-8")
    raise KeyError(name)


def all_reference_sql() -> dict[str, str]:
    """Every reference statement by query name."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
