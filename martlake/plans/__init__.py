"""End-to-end jobs: each takes a SparkSession and the raw input folder and returns a DataFrame.

Expected-result SQL for a job's report query sits beside the code as ``<name>.sql``.
"""

from pathlib import Path


def sql_text(name: str) -> str:
    """The expected-result SQL statement stored as ``<name>.sql`` next to these modules."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
