"""Envelope parsing, quarantine and unpacking on invented messages, odd ones included."""

from __future__ import annotations

from claimsieve.plans import intake
from claimsieve.sources.messages import envelope_status, quarantine
from tests.builders import envelope, messages_df

# All claims below are made up for the test; the truncated and glued texts are deliberately corrupt.
LINE = {"d505_01": "A1", "e505_02": "0", "d505_13": "01-02-2020", "e505_06": "1.5", "d505_03": "x},{y"}
MESSAGES = [
    envelope({"d504_01": "A1", "d504_13": "3"}, [LINE, dict(LINE, e505_01="2")]),
    envelope({"d504_01": "A2"}, None),
    envelope({"d504_01": "A3"}, []),
    envelope({"d504_02": "P9"}, [LINE]),
    envelope({"d504_01": "  "}, [LINE]),
    '{"d504Bean":{"d504_01":"A4"',
    envelope({"d504_01": "A5"}, [LINE]) + envelope({"d504_01": "A6"}, [LINE]),
    '{"d505BeanList":[]}',
]


def test_envelope_status(spark):
    rows = {r.msg_id: r for r in envelope_status(messages_df(spark, MESSAGES)).collect()}
    assert [rows[i].ok for i in range(1, 9)] == [True, True, True, True, True, False, False, False]
    assert [rows[i].line_count for i in range(1, 6)] == [2, 0, 0, 1, 1]
    assert rows[1].claim_id == "A1" and rows[4].claim_id is None
    assert rows[6].corrupt == MESSAGES[5] and rows[1].corrupt is None


def test_quarantine_reasons(spark):
    rows = {r.msg_id: r.reason for r in quarantine(messages_df(spark, MESSAGES)).collect()}
    assert rows == {4: "missing_claim_id", 5: "missing_claim_id", 6: "unparseable", 7: "unparseable",
                    8: "unparseable"}


def test_lines_keep_text_and_positions(spark):
    lines = intake.claim_lines(messages_df(spark, MESSAGES)).collect()
    assert sorted((r.msg_id, r.pos) for r in lines) == [(1, 1), (1, 2)]
    assert all(r.d505_03 == "x},{y" for r in lines)


def test_headers_only_usable(spark):
    headers = intake.claim_headers(messages_df(spark, MESSAGES)).collect()
    assert sorted(r.d504_01 for r in headers) == ["A1", "A2", "A3"]
