"""Audit policies: the thresholds and rule variants of the two audits.

``AS_WRITTEN`` reproduces the original rules literally, quirks included:
the readmission window is 7,000 days (a seconds gap compared with a
milliseconds constant), gaps have no lower bound and a claim's own history
row counts, the secondary rules only apply to patients with both history and
settlements, a claim needs at least one discharge-day line, and all copies of
a message count.

``CORRECTED`` is the evident intent: a 7-day window of non-negative gaps
against other stays, independent rules with missing totals as 0, zero to 15
discharge-day lines, one envelope per claim and calendar-date matching.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class AuditPolicy:
    name: str
    max_stay_days: float = 14.0
    counted_item_class: str = "0"
    max_discharge_day_lines: int = 15
    min_discharge_day_lines: int = 1
    reimbursement_cap: Decimal = Decimal("300000")
    readmission_days: int = 7000
    min_gap_days: int | None = None
    exemption_ok_codes: tuple[str, ...] = ("0", "")


AS_WRITTEN = AuditPolicy(name="AS_WRITTEN")

CORRECTED = AuditPolicy(
    name="CORRECTED",
    min_discharge_day_lines=0,
    readmission_days=7,
    min_gap_days=0,
)

SUCCESS = "success"
ERROR = "error"
