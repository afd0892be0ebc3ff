"""Writing the archive audit: clean records and a quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame

from phrasemill.operators.archive import split_clean_and_quarantine


def write_archive_audit(records: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write records without any problem (one row per position) to
    ``clean_path`` and (position, reason) rows to ``quarantine_path``."""
    clean, quarantine = split_clean_and_quarantine(records)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    clean.write.mode("overwrite").parquet(clean_path)
