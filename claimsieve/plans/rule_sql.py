"""Audit rules written as Spark SQL over named views of one batch.

Analysts can state a rule as a SQL statement over four views and run it
with :func:`run_rule_sql`:

* ``claims``: one row per usable header copy (msg_id, claim_id, patient_id,
  hospital_id, admit_date, discharge_date, discharge_text, stay_days,
  exemption_code, diagnosis_code);
* ``claim_lines``: one row per line of a usable message (msg_id, pos,
  claim_id, item_class, line_date, line_amount);
* ``history``: typed stay history; ``settlements``: typed settlements.

:func:`rule_trial` runs a new rule over past claims. Its views hold every wire
field as sent, and its text can call ``wire_date`` and ``wire_number``:

* ``claims``: the 65 header fields of each claim's one envelope;
* ``claim_lines``: the 44 fields of each line of these envelopes, and ``claim_id``;
* ``history`` and ``settlements``: all columns of the stored tables.

Placeholders such as ``{claims}`` bind the DataFrames directly, so nothing
is registered in the session catalog and concurrent batches cannot see each
other's views. Catalyst plans the statement like any DataFrame query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions import as_money
from claimsieve.functions.values import register_sql_readers
from claimsieve.operators.typing import typed_headers, typed_history, typed_settlements
from claimsieve.plans.audit_corrected import audit_envelopes
from claimsieve.policy import SUCCESS
from claimsieve.schemas import HEADER_FIELDS, LINE_FIELDS
from claimsieve.sinks.tables import stored
from claimsieve.sources.messages import CLAIM_ID_ONLY, latest_messages, line_rows, parse_messages

# The discharge-day limit over the views. Header copies and counted lines are
# reduced per claim and day before they meet; their product is the number of
# pairs, so no pairs are formed.
PRIMARY_AUDIT_SQL = """
WITH stays AS (
  SELECT claim_id, discharge_text AS day, count(*) AS copies
  FROM {claims} WHERE stay_days <= 14 GROUP BY claim_id, discharge_text
), charges AS (
  SELECT claim_id, line_date AS day, count(*) AS counted
  FROM {claim_lines} WHERE item_class = '0' GROUP BY claim_id, line_date
), pairs AS (
  SELECT claim_id, sum(copies * counted) AS cnt
  FROM stays JOIN charges USING (claim_id, day) GROUP BY claim_id
)
SELECT claim_id, cnt FROM pairs WHERE cnt <= 15
"""


def rule_views(messages: DataFrame, history: DataFrame, settlements: DataFrame) -> dict[str, DataFrame]:
    """The four views a rule statement can name."""
    parsed = parse_messages(messages)
    lines = line_rows(parsed, ["d505_01", "e505_02", "d505_13", "e505_06"], usable_only=True).select(
        "msg_id", "pos",
        F.col("d505_01").alias("claim_id"),
        F.col("e505_02").alias("item_class"),
        F.col("d505_13").alias("line_date"),
        as_money("e505_06").alias("line_amount"),
    )
    return {
        "claims": typed_headers(parsed).drop("arrival_time"),
        "claim_lines": lines,
        "history": typed_history(history),
        "settlements": typed_settlements(settlements),
    }


def run_rule_sql(spark: SparkSession, statement: str, messages: DataFrame, history: DataFrame,
                 settlements: DataFrame) -> DataFrame:
    """Run a rule statement over the batch's views; returns its result as a DataFrame."""
    views = rule_views(messages, history, settlements)
    return spark.sql(statement, **views)


# Claims that charge an item twice on one day.
REPEATED_ITEM_SQL = """
SELECT claim_id FROM {claim_lines}
WHERE d505_03 <> '' AND wire_date(d505_13) IS NOT NULL
GROUP BY claim_id, d505_03, wire_date(d505_13) HAVING count(*) > 1
"""


def wire_views(envelopes: DataFrame, history: DataFrame, settlements: DataFrame) -> dict[str, DataFrame]:
    """Views of every field as sent, over chosen envelopes with ``claim_id``, ``header`` and ``lines``."""
    lines = envelopes.select("claim_id", F.explode("lines").alias("line"))
    return {
        "claims": envelopes.select(*[f"header.{name}" for name in HEADER_FIELDS]),
        "claim_lines": lines.select("claim_id", *[f"line.{name}" for name in LINE_FIELDS]),
        "history": history,
        "settlements": settlements,
    }


def rule_trial(messages: DataFrame, history: DataFrame, settlements: DataFrame,
               statement: str = REPEATED_ITEM_SQL) -> DataFrame:
    """claim_id, hospital_id, verdict and newly_rejected of the past claims that a new rule would reject.

    ``statement`` returns claim ids in its first column; braces that are no
    placeholder are doubled in it. Repeated ids count once, and NULL or unknown
    ids are left out. ``newly_rejected`` marks claims that the audit accepts today.
    """
    spark = messages.sparkSession
    register_sql_readers(spark)
    # Choosing a claim's message moves its whole text, so the chosen ones are stored for the rule and the audit.
    chosen = stored(latest_messages(parse_messages(messages, **CLAIM_ID_ONLY)).drop("claim_id"), "chosen-messages")
    envelopes = parse_messages(chosen)
    caught = spark.sql(statement, **wire_views(envelopes, history, settlements))
    caught = caught.toDF("claim_id", *[f"other_{i}" for i in range(1, len(caught.columns))])
    verdicts = audit_envelopes(envelopes, history, settlements).select("claim_id", "hospital_id", "verdict")
    return verdicts.join(caught.select(F.col("claim_id").cast("string")), "claim_id", "left_semi").withColumn(
        "newly_rejected", F.col("verdict") == SUCCESS)
