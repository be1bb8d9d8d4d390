"""Helpers for inspecting query plans."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
