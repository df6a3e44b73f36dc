import random
import re

from pyspark.sql import functions as F

from claimsieve.llm import secret_scan
from claimsieve.llm.secret_scan import RULES, Rule, scan

PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def brute_force(text):
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            if len(m[group]) >= least:
                found.append((m.start(), place, m.end(), kind))
    return sorted(found)


def invented_texts():
    """Made-up credentials for the test, whole, cut short, adjoining and between wide characters."""
    rng = random.Random(4)
    parts = ["token=", "Secret : '", "api_key\"=\"", "PASSWORD:", "AKIA", "AKIAABCDEFGH1234", "é", "😀", " ", "\n", "abc", "=", "'",
             "0123456789abcdef" * 2, "deadbeef", "Zz9_-+/", "ABCDEFGH12345678", ":"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(500)]
    return texts + [None, "", "token=secret: abcdefghij", "a" * 100_000, "token=abcdefgh " * 3_000]


def test_spans_equal_a_plain_search(spark, scratch_dir):
    rows = list(enumerate(invented_texts()))
    df = spark.createDataFrame(rows + rows[:3], "doc_id long, text string").withColumn("blob", F.lit("own"))
    got = scan(df, f"{scratch_dir}/ledger").collect()
    assert len(got) == len(rows) + 3
    texts = dict(rows)
    for r in got:
        assert [tuple(s) for s in r.spans] == brute_force(texts[r.id])


def test_only_unseen_texts_and_rule_versions_are_scanned(spark, scratch_dir):
    old = spark.createDataFrame([(1, "token=abcdefgh"), (2, "token=abcdefgh"), (None, "x")], "doc_id long, text string")
    new = old.union(spark.createDataFrame([(3, "secret=abcdefgh1")], old.schema))
    ledger = secret_scan.BlobLedger(spark, f"{scratch_dir}/ledger")
    assert scan(old, f"{scratch_dir}/ledger").where("size(spans) = 1").count() == 2
    assert ledger.scanned().count() == 2 * len(RULES)
    assert scan(new, f"{scratch_dir}/ledger").where("size(spans) = 1").count() == 3
    assert ledger.scanned().count() == 3 * len(RULES)
    written = spark.read.parquet(f"{scratch_dir}/ledger/scanned")
    assert written.count() == written.distinct().count()
    changed = (*RULES[:2], Rule("hex", "[a-h]{8,}", least=8, version=2))
    found = scan(new, f"{scratch_dir}/ledger", rules=changed)
    assert found.where("exists(spans, s -> s.kind = 'hex')").count() == 3
    assert ledger.scanned().count() == 3 * (len(RULES) + 1)


def test_redaction_masks_overlapping_spans_once(spark, scratch_dir):
    secret = "0123456789abcdef" * 2  # made up for the test
    df = spark.createDataFrame([(1, f"é token={secret} end"), (2, "clean"), (3, None)], "doc_id long, text string")
    spans = scan(df, f"{scratch_dir}/ledger")
    out = df.join(spans, df["doc_id"] == spans["id"]).select("id", secret_scan.redact(F.col("text"), F.col("spans")))
    assert {tuple(r) for r in out.collect()} == {(1, "é [SECRET] end"), (2, "clean"), (3, None)}
