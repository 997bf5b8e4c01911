"""Metric operators: functions from DataFrames to a lazy DataFrame.

Beside the modules lie plain SQL statements (``{name}.sql``) that state what
several metrics return, over tables named as the sources.  They serve as an
independent check of the DataFrame code; ``{{other}}`` inside one stands for
the text of ``other.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def sql_names() -> list[str]:
    """Names of the SQL statements shipped with the operators."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def result_sql(name: str) -> str:
    """The SQL statement ``name``, with included statements expanded."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: result_sql(m.group(1)), text)
