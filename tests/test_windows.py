"""Readmission windows: every gap is judged rightly, and a long window repeats a claim no more than a short one."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from claimsieve.operators.readmission import _asked_slots, with_windowed_readmission
from tests.builders import history_df


@pytest.mark.parametrize("lo,hi", [(0, 7), (0, 30), (2, 5), (0, 0)])
def test_each_gap_around_the_window(spark, lo, hi):
    # Made-up claims of one patient each, admitted before and after the first day of 1970.
    day = date(1969, 12, 20)
    made = [(f"c{i}-{gap}", day + timedelta(i), gap) for i in range(0, 24, 3) for gap in range(lo - 2, hi + 3)]
    claims = spark.createDataFrame(
        [(c, f"p{c}", "h", "d", "", admitted) for c, admitted, _ in made] + [("none", "p", "h", "d", "", None)],
        "claim_id string, patient_id string, hospital_id string, diagnosis_code string, exemption_code string, admit_date date")
    history = history_df(spark, [{"d504_01": "earlier", "d504_02": f"p{c}", "d504_14": "h", "d504_21": "d",
                                  "d504_12": (admitted - timedelta(gap)).strftime("%d-%m-%Y")} for c, admitted, gap in made])
    found = {r.claim_id: r.readmitted_after for r in with_windowed_readmission(claims, history, ["claim_id"], lo, hi, ("0", "")).collect()}
    assert found == {"none": None} | {c: gap if lo <= gap <= hi else None for c, _, gap in made}
    assert claims.agg(F.max(F.size(_asked_slots(lo, hi)))).first()[0] <= 2
