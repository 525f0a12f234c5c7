"""Jobs and reports over a folder of ledger tables.

Each public function takes ``(spark, base_dir)`` and returns a DataFrame;
``run_*`` functions take input and output locations and write their results.
Reference SQL for checking a report lives beside its code as ``<name>.sql``
and runs on DuckDB with the tables registered as views under their names.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of one report, for checking results on DuckDB.

    A ``{{other}}`` token stands for the whole query of ``other.sql``, used
    as a subquery, so derived reports restate no shared logic.
    """
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), text)


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
