"""Structured Streaming jobs over arriving sales rows.

Expected-result SQL for the final state of each stream sits beside the code as
``<name>.sql`` files (DuckDB dialect over the raw tables).
"""

from pathlib import Path


def sql_text(name: str) -> str:
    """The expected-result SQL statement stored as ``<name>.sql`` next to these modules."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
