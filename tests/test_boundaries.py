"""Boundary cases of every audit rule, under both policies.

Each case starts from one base claim and changes one thing. All claims,
patients, hospitals and amounts are invented for the test.
"""

from __future__ import annotations

import pytest

from claimsieve.plans.audit_corrected import claim_audit_corrected
from claimsieve.plans.audit_written import claim_audit
from tests.builders import envelope, history_df, messages_df, settlements_df

ADMIT = "10-03-2020"
DISCHARGE = "15-03-2020"


def _day_before_admit(days: int) -> str:
    from datetime import date, timedelta

    d = date(2020, 3, 10) - timedelta(days=days)
    return d.strftime("%d-%m-%Y")


def _case(n: int, **change):
    cid, pid = f"C{n:02d}", f"P{n:02d}"
    header = {"d504_01": cid, "d504_02": pid, "d504_11": ADMIT, "d504_12": DISCHARGE, "d504_13": "5",
              "d504_14": "H1", "d504_20": "", "d504_21": "X"}
    line = {"d505_01": cid, "e505_02": "0", "d505_13": DISCHARGE, "e505_06": "100.0000"}
    lines = [dict(line) for _ in range(3)]
    hist = {"d504_01": f"S{n:02d}", "d504_02": pid, "d504_11": "01-01-2020", "d504_12": _day_before_admit(60),
            "d504_13": "9", "d504_14": "H2", "d504_20": "0", "d504_21": "Y"}
    sett = {"d506_01": f"T{n:02d}", "d506_02": f"S{n:02d}", "e506_01": pid, "d506_13": "20-01-2020",
            "d506_24": "1000.0000", "d506_25": "0"}
    copies = 1
    if "stay" in change:
        header["d504_13"] = change["stay"]
    if "n_lines" in change:
        lines = [dict(line) for _ in range(change["n_lines"])]
    if change.get("lines_day_before"):
        for ln in lines:
            ln["d505_13"] = "14-03-2020"
    if "extra_class_1" in change:
        lines += [dict(line, e505_02="1") for _ in range(change["extra_class_1"])]
    if "same_gap" in change:
        hist["d504_14"] = "H1"
        hist["d504_12"] = _day_before_admit(change["same_gap"])
    if "diag_gap" in change:
        hist["d504_21"] = "X"
        hist["d504_12"] = _day_before_admit(change["diag_gap"])
    if "exemption" in change:
        if change["exemption"] is None:
            del header["d504_20"]
        else:
            header["d504_20"] = change["exemption"]
    if "paid" in change:
        sett["d506_24"] = change["paid"]
    if "flag" in change:
        sett["d506_25"] = change["flag"]
    if change.get("self_history"):
        hist.update({"d504_01": cid, "d504_14": "H1", "d504_21": "X", "d504_11": ADMIT, "d504_12": DISCHARGE})
    if "line_date" in change:
        for ln in lines:
            ln["d505_13"] = change["line_date"]
    if change.get("no_lines"):
        lines = None
    copies = change.get("copies", 1)
    histories = [] if change.get("no_history") else [hist]
    settlements = [] if change.get("no_settlement") else [sett]
    return cid, [envelope(header, lines)] * copies, histories, settlements


CASES = [
    (1, {}, "success", "success"),
    (2, {"stay": "14"}, "success", "success"),
    (3, {"stay": "15"}, "error", "error"),
    (4, {"stay": ""}, "error", "error"),
    (5, {"n_lines": 15}, "success", "success"),
    (6, {"n_lines": 16}, "error", "error"),
    (7, {"lines_day_before": True}, "error", "success"),
    (8, {"extra_class_1": 16}, "success", "success"),
    (9, {"same_gap": 7}, "error", "error"),
    (10, {"same_gap": 8}, "error", "success"),
    (11, {"same_gap": 7000}, "error", "success"),
    (12, {"same_gap": 7001}, "success", "success"),
    (13, {"same_gap": -30}, "error", "success"),
    (14, {"diag_gap": 7}, "error", "error"),
    (15, {"diag_gap": 7, "exemption": "1"}, "success", "success"),
    (16, {"diag_gap": 7, "exemption": None}, "success", "success"),
    (17, {"paid": "299700"}, "success", "success"),
    (18, {"paid": "299700.01"}, "error", "error"),
    (19, {"flag": "1"}, "error", "error"),
    (20, {"flag": ""}, "success", "success"),
    (21, {"flag": "1", "no_history": True}, "success", "error"),
    (22, {"same_gap": 7, "no_settlement": True}, "success", "error"),
    (23, {"self_history": True}, "error", "success"),
    (24, {"copies": 2}, "success", "success"),
    (25, {"copies": 3}, "error", "success"),
    (26, {"line_date": "15-03-2020 09:30:00"}, "error", "success"),
    (27, {"no_lines": True}, "error", "success"),
]


@pytest.fixture(scope="module")
def audited(spark):
    values, hist, sett, expected = [], [], [], {}
    for n, change, written, corrected in CASES:
        cid, msgs, h, s = _case(n, **change)
        values += msgs
        hist += h
        sett += s
        expected[cid] = (written, corrected)
    m = messages_df(spark, values)
    h = history_df(spark, hist)
    s = settlements_df(spark, sett)
    written = {r.claim_id: r.verdict for r in claim_audit(m, h, s).collect()}
    corrected = {r.claim_id: r.verdict for r in claim_audit_corrected(m, h, s).collect()}
    return expected, written, corrected


@pytest.mark.parametrize("n", [c[0] for c in CASES])
def test_as_written(audited, n):
    expected, written, _ = audited
    cid = f"C{n:02d}"
    assert written[cid] == expected[cid][0]


@pytest.mark.parametrize("n", [c[0] for c in CASES])
def test_corrected(audited, n):
    expected, _, corrected = audited
    cid = f"C{n:02d}"
    assert corrected[cid] == expected[cid][1]


def test_one_verdict_per_claim(audited):
    expected, written, corrected = audited
    assert set(written) == set(expected) == set(corrected)
