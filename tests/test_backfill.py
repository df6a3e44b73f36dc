"""Dump backfill: tuple arity, naming by position and the envelope round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimsieve.plans.backfill import claim_envelopes, dump_backfill, envelope_messages, lines_by_claim
from claimsieve.schemas import DUMP_SCHEMA, HEADER_FIELDS, LINE_FIELDS
from claimsieve.sources.dumps import named_records, rejected_tuples
from claimsieve.sources.messages import parse_messages


def _quote(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _tuple(values: list[str]) -> str:
    return "values (" + ", ".join(values) + ");"


def _header_values(cid: str) -> list[str]:
    # Made-up header values: a quoted comma, an apostrophe, a to_date call and bare nulls.
    vals = ["null"] * len(HEADER_FIELDS)
    vals[HEADER_FIELDS.index("d504_01")] = _quote(cid)
    vals[HEADER_FIELDS.index("d504_02")] = _quote("P1")
    vals[HEADER_FIELDS.index("d504_11")] = "to_date('10-03-2020', 'dd-mm-yyyy')"
    vals[HEADER_FIELDS.index("d504_14")] = "123456789"
    vals[HEADER_FIELDS.index("n504_18")] = _quote("Road 1, Room 2")
    vals[HEADER_FIELDS.index("d504_22")] = _quote("it's")
    return vals


def _line_values(cid: str, key: str) -> list[str]:
    vals = ["null"] * len(LINE_FIELDS)
    vals[LINE_FIELDS.index("d505_01")] = _quote(cid)
    vals[LINE_FIELDS.index("e505_01")] = _quote(key)
    vals[LINE_FIELDS.index("d505_03")] = _quote("pills, 10 mg")
    vals[LINE_FIELDS.index("e505_06")] = "12.5"
    return vals


def _dumps(spark):
    header_lines = ["prompt Importing table D504...", "insert into D504 (...)", _tuple(_header_values("K1")),
                    "insert into D504 (...)", _tuple(_header_values("K2")),
                    "insert into D504 (...)", _tuple(_header_values("K3")[:-1]), "commit;"]
    line_lines = ["insert into D505 (...)", _tuple(_line_values("K1", "1")),
                  "insert into D505 (...)", _tuple(_line_values("K1", "2")),
                  "insert into D505 (...)", _tuple(_line_values("K1", "3") + ["null"])]
    h = spark.createDataFrame([("h.sql", i + 1, t) for i, t in enumerate(header_lines)], DUMP_SCHEMA)
    ln = spark.createDataFrame([("l.sql", i + 1, t) for i, t in enumerate(line_lines)], DUMP_SCHEMA)
    return h, ln


def test_arity_and_rejects(spark):
    h, ln = _dumps(spark)
    rejected = {(r.source, r.arity) for r in rejected_tuples(h, ln).collect()}
    assert rejected == {("header", 64), ("line", 45)}
    records = named_records(h, "header").collect()
    assert [r.d504_01 for r in records] == ["K1", "K2"]
    assert records[0].n504_18 == "Road 1, Room 2" and records[0].d504_22 == "it's"
    assert records[0].d504_11 == "10-03-2020" and records[0].d504_13 == "null"


def test_lines_grouped_in_file_order(spark):
    _, ln = _dumps(spark)
    row = lines_by_claim(ln).first()
    assert (row.claim_id, row.line_keys, row.lines) == ("K1", ["1", "2"], 2)


def test_envelopes_without_lines_have_no_list(spark):
    h, ln = _dumps(spark)
    rows = {r.claim_id: r.line_count for r in claim_envelopes(h, ln).collect()}
    assert rows == {"K1": 2, "K2": None}


def test_envelope_json_round_trip(spark):
    h, ln = _dumps(spark)
    msgs = envelope_messages(h, ln)
    parsed = parse_messages(msgs.select("value")).select("claim_id", "header", "lines", "ok").collect()
    by_id = {r.claim_id: r for r in parsed}
    assert all(r.ok for r in parsed)
    assert len(by_id["K1"].lines) == 2 and len(by_id["K2"].lines) == 0
    names = named_records(h, "header").collect()
    for rec in names:
        header = by_id[rec.d504_01].header.asDict()
        assert all(header[f] == rec[f] for f in HEADER_FIELDS)
    assert '"d505BeanList"' not in msgs.filter(F.col("claim_id") == "K2").first().value


def test_backfill_writes_messages(spark, scratch_dir):
    h, ln = _dumps(spark)
    out = {r.claim_id: (r.line_count, r.hospital_id) for r in dump_backfill(spark, h, ln, scratch_dir).collect()}
    assert out == {"K1": (2, "123456789"), "K2": (0, "123456789")}
    assert spark.read.parquet(f"{scratch_dir}/rejects").count() == 2
