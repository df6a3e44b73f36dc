"""Reference SQL kept beside the jobs: plain DuckDB statements over the raw tables.

Each file states naively what one job computes, so the Spark job can be
checked against it on small tables (the tables are registered as views under
their own names).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` beside this module."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


_PER_CLAIM = "row_number() OVER (PARTITION BY value->>'$.d504Bean.d504_01'"


def corrected_facts_choosing_per(partition: str) -> str:
    """The corrected facts statement with the latest envelope chosen per ``partition`` instead of per claim id.

    ``partition`` is a DuckDB expression list over the usable messages, such
    as the claim id and the arrival interval, or the message text itself.
    """
    text = reference_sql("corrected_claim_facts")
    return text.replace(_PER_CLAIM, f"row_number() OVER (PARTITION BY {partition}")
