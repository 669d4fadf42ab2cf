"""Query plans as text, for logging and for tests that assert on plan structure."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `df.explain(mode)`. After `df` is collected, this shows the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def get_physical_operators(df: DataFrame) -> list[str]:
    """Return the physical operator names, with children listed before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_plan_text(df), flags=re.MULTILINE)
