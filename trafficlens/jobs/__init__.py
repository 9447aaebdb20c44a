"""Runnable jobs: each takes a SparkSession and the folder of input tables and returns a DataFrame.

The jobs pick their parameters' defaults (the most recent partition day as the
report day, English as the language) so that each can run on its own; the
operators and plans they call take every parameter explicitly.
"""

from importlib import resources as _resources


def reference_sql() -> dict[str, str]:
    """DuckDB SQL that states the result of some jobs, keyed by job name.

    Each ``<job>.sql`` file beside the job modules reads the input tables as
    views under their own names and returns the job's columns; the tests
    compare the Spark job with it.
    """
    out = {}
    for entry in _resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
