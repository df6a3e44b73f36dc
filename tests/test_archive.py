"""Archive upkeep: compaction keeps every record, replay detection matches a brute-force check."""

from __future__ import annotations

import collections
import glob
import os
from datetime import datetime
from claimsieve.schemas import ARCHIVE_STAGING_SCHEMA
from claimsieve.sources.archive import json_field_extract, json_lines_scan
from claimsieve.sources.tables import read_table

T0 = datetime(2020, 1, 1, 0, 0, 0)


def _staging(spark):
    # Made-up staged files: CRLF records, an empty line, a glued line and a replayed file.
    rows = []
    for f in range(5):
        folder = "adopt" if f % 2 == 0 else "noadopt"
        path = f"staging/n0/{folder}/{1000 + f}.txt"
        for i in range(4):
            rows.append((path, i + 1, f'{{"d504_01":"c{f}-{i}","d504_14":"h{i}"}}\r', T0))
    rows.append(("staging/n0/adopt/2000.txt", 1, "", T0))
    rows.append(("staging/n0/adopt/2001.txt", 1, '{"d504_01":"g1"}{"d504_01":"g2"}\r', T0))
    for i in range(4):
        rows.append(("staging/n0/adopt/3000.txt", i + 1, f'{{"d504_01":"c0-{i}","d504_14":"h{i}"}}\r', T0))
    return spark.createDataFrame(rows, ARCHIVE_STAGING_SCHEMA)


def test_scan_and_extract(spark):
    st = _staging(spark)
    scanned = {(r.file_path, r.line_no): r for r in json_lines_scan(st).collect()}
    assert scanned[("staging/n0/adopt/2001.txt", 1)].corrupt == '{"d504_01":"g1"}{"d504_01":"g2"}'
    assert scanned[("staging/n0/adopt/2000.txt", 1)].corrupt == ""
    assert scanned[("staging/n0/adopt/1000.txt", 1)].d504_01 == "c0-0"
    extracted = json_field_extract(st).collect()
    assert len(extracted) == 24 and {r.hospital_id for r in extracted} == {"h0", "h1", "h2", "h3"}


def _brute_force_replays(rows):
    files = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.file_path, r.line_no)):
        rec = r.record[:-1] if r.record.endswith("\r") else r.record
        files[r.file_path].append(rec)
    groups = collections.defaultdict(list)
    for path, recs in files.items():
        recs = [x for x in recs if x]
        if recs:
            groups[(path.split("/")[-2], tuple(recs))].append(path)
    return sorted((v, sorted(p), len(k)) for (v, k), p in groups.items() if len(p) >= 2)
