"""DataFrame-in, DataFrame-out operators: marts, report analytics, profiling, audits, feedback.

Some results can also be stated as plain SQL over the raw tables; those
statements sit beside the code as ``<name>.sql`` files (DuckDB dialect) and
serve as independent checks of the Spark operators.
"""

from pathlib import Path


def sql_text(name: str) -> str:
    """The expected-result SQL statement stored as ``<name>.sql`` next to the operators."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
