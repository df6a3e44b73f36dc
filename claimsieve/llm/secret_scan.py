"""Secret scanning over every version of every text, each distinct text once.

Texts are addressed by their SHA-256. A ledger remembers which text has been
scanned by which version of which rule, so a run scans only pairs it has not
seen: new texts, and all texts for a rule that changed. Findings are stored by
text and joined back to every row that holds it, whatever its path or id.

All work is DataFrame expressions. Null texts count as empty. Repeated rows
and rows with a null id are scanned like others. Positions count code points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from claimsieve.llm.tables import stage


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    ``pattern`` must not match the empty text. Raise ``version`` with every change.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}", least=32),
)

LEDGER_SCHEMA = T.StructType([T.StructField("blob", T.StringType()), T.StructField("rule", T.StringType())])
FINDINGS_SCHEMA = T.StructType(
    [
        *LEDGER_SCHEMA.fields,
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
    ]
)


def blob_id(text: Column) -> Column:
    """The content address of a text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(text: Column, rule: Rule) -> Column:
    """All matches of a rule with the text before each: array of place, gap, length and value length."""
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
    )
    lengths = F.transform(
        found,
        lambda m, i: F.struct(
            F.lit(rule.key).alias("rule"),
            i.alias("place"),
            F.length(m["gap"]).cast("bigint").alias("gap"),
            F.length(m["hit"]).cast("bigint").alias("length"),
            F.length(m["value"]).alias("value"),
        ),
    )
    return F.when(text.rlike(rule.pattern), lengths)


def find_spans(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings (``blob, rule, start, end``) of texts given as ``blob, text, rules to run``."""
    text = F.coalesce("text", F.lit(""))
    nothing = F.array().cast("array<struct<rule:string,place:int,gap:bigint,length:bigint,value:int>>")
    per_rule = [
        F.coalesce(F.when(F.array_contains("todo", r.key), _matches(text, r)), nothing) for r in rules
    ]
    # A text that stands in the input twice gives equal matches, which count once.
    matches = blobs.select("blob", F.inline(F.concat(*per_rule))).where("length is not null").distinct()
    before = Window.partitionBy("blob", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    least = F.create_map(*[F.lit(x) for r in rules for x in (r.key, r.least)])
    return (
        matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
        .where(F.col("value") >= least[F.col("rule")])
        .select("blob", "rule", (F.col("end") - F.col("length")).alias("start"), "end")
    )


class BlobLedger:
    """Scanned texts and their findings, kept in a folder across runs.

    Findings are written before the ledger entries that vouch for them, so a
    run that fails in between is repeated, and repeated findings count once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._path}/{name}")
        files = folder.getFileSystem(self._spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(f"{self._path}/{name}").distinct()

    def scanned(self) -> DataFrame:
        return self._read("scanned", LEDGER_SCHEMA)

    def findings(self) -> DataFrame:
        return self._read("findings", FINDINGS_SCHEMA)

    def record(self, findings: DataFrame, scanned: DataFrame) -> None:
        findings.write.mode("append").parquet(f"{self._path}/findings")
        scanned.write.mode("append").parquet(f"{self._path}/scanned")


def scan(
    docs: DataFrame,
    ledger_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Scan the texts the ledger has not seen and return every row's findings.

    One row per row of ``docs``: ``id``, ``blob`` and ``spans``, an array of
    ``start, place, end, kind`` in that order (``place`` is the rule's rank).
    """
    ledger = BlobLedger(docs.sparkSession, ledger_path)
    versions = stage(docs.select(F.col(id_col).alias("id"), blob_id(F.col(text_col)).alias("blob")), "versions")
    pairs = (
        versions.groupBy("blob")
        .agg(F.min("id").alias("id"))
        .withColumn("rule", F.explode(F.array(*[F.lit(r.key) for r in rules])))
    )
    unseen = stage(
        pairs.join(ledger.scanned(), ["blob", "rule"], "left_anti")
        .groupBy("blob", "id")
        .agg(F.collect_set("rule").alias("todo")),
        "unseen",
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    held = texts.withColumn("_blob", blob_id(F.col("text")))
    blobs = held.join(
        unseen.hint("shuffle_hash"), (held["_blob"] == unseen["blob"]) & held["_id"].eqNullSafe(unseen["id"])
    )
    ledger.record(find_spans(blobs, rules), unseen.select("blob", F.explode("todo").alias("rule")))

    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)])
    kind = F.create_map(*[F.lit(x) for r in rules for x in (r.key, r.kind)])
    spans = (
        ledger.findings()
        .where(F.col("rule").isin([r.key for r in rules]))
        .groupBy("blob")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "start", order[F.col("rule")].alias("place"), "end", kind[F.col("rule")].alias("kind")
                    )
                )
            ).alias("spans")
        )
    )
    none = F.array().cast(spans.schema["spans"].dataType)
    return versions.join(spans, "blob", "left").select("id", "blob", F.coalesce("spans", none).alias("spans"))


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each found span, or run of overlapping spans, replaced by ``mask``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))

    def step(state, span):
        clear = span["start"] >= state["at"]
        between = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(
            F.when(clear, F.concat(state["done"], between, F.lit(mask))).otherwise(state["done"]).alias("done"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    def finish(state):
        return F.concat(state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
