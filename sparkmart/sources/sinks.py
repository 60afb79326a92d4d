"""Writing results for downstream consumers (dashboards, the lead-time update process)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_report(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    run_key: dict[str, object] | None = None,
    sort_within: Sequence[str] | None = None,
) -> str:
    """Write a report so that a rerun for the same run key replaces only its own output.

    Each ``run_key`` entry (for example ``{"as_of": "2024-07-01"}``) names a folder level, read back
    as a column. Rerunning a week replaces all of that week's folder, even with no rows, and leaves
    the other weeks alone. Without a run key the whole path is replaced.
    """
    out = df
    folder = "/".join([path.rstrip("/"), *(f"{key}={value}" for key, value in (run_key or {}).items())])
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(folder)
    return path
