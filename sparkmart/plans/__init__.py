"""End-to-end jobs. Each subpackage holds one workload's DataFrame code and, beside it, the
DuckDB SQL that states independently what each of its queries returns (used by the tests)."""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` stored beside the code of ``package`` (e.g. 'sparkmart.plans.sales')."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def sql_names(package: str) -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(package).iterdir() if p.name.endswith(".sql")
    )
