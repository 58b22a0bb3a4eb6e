"""Reading raw inputs, building and opening the lake, and publishing gold tables.

Expected-result SQL for what a load must produce sits beside the code as
``<name>.sql`` files (DuckDB dialect over the raw tables).
"""

from pathlib import Path


def sql_text(name: str) -> str:
    """The expected-result SQL statement stored as ``<name>.sql`` next to these modules."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
