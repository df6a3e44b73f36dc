"""Wire layouts of the claim messages, stay history and settlements.

Every wire value is text. The header and line field lists below are the
positional layouts used by the claim producer and by the SQL dumps; the
JSON schemas declare the same fields so that no batch ever infers a schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Claim header (table D504): the 65 wire fields in producer / dump column order.
HEADER_FIELDS = [
    "d504_01", "d504_02", "d504_28", "e504_01", "d504_03", "d504_04", "d504_05", "d504_06", "d504_07", "e504_02",
    "d504_08", "d504_09", "d504_10", "d504_11", "d504_12", "d504_13", "d504_14", "d504_15", "d504_16", "n504_11",
    "d504_17", "n504_12", "d504_18", "d504_19", "d504_20", "n504_13", "n504_14", "n504_15", "d504_21", "n504_28",
    "n504_29", "d504_22", "d504_23", "d504_24", "d504_25", "d504_26", "d504_27", "e504_03", "e504_04", "e504_05",
    "e504_07", "e504_08", "e504_06", "e504_10", "e504_11", "e504_98", "e504_99", "e504_12", "e504_13", "d504_29",
    "n504_02", "n504_16", "n504_17", "n504_18", "n504_19", "n504_20", "n504_21", "n504_22", "n504_23", "n504_24",
    "n504_25", "n504_26", "n504_27", "e504_97", "n504_99",
]

# Charge line (table D505): the 44 wire fields in producer / dump column order.
LINE_FIELDS = [
    "d505_01", "e505_01", "d505_14", "d505_02", "e505_02", "d505_03", "e505_03", "d505_04", "e505_04", "d505_05",
    "d505_06", "d505_07", "d505_08", "d505_09", "d505_10", "d505_12", "d505_13", "e505_05", "e505_06", "e505_07",
    "e505_08", "e505_09", "e505_99", "e505_10", "n505_15", "n505_01", "n505_02", "n505_11", "n505_12", "n505_13",
    "n505_14", "n505_16", "n505_17", "n505_18", "n505_19", "e505_98", "n505_20", "n505_21", "n505_22", "n505_23",
    "n505_24", "n505_25", "n505_26", "e505_97",
]

# Personal fields of a header; previews and logs leave them out.
PERSONAL_HEADER_FIELDS = ["d504_03", "d504_05", "n504_16", "n504_17", "n504_18"]

CORRUPT_COLUMN = "_corrupt_record"


def _text_struct(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# Messages carry their keys in sorted order, so the parsed struct (and any JSON
# written back from it) keeps that order.
HEADER_SCHEMA = _text_struct(sorted(HEADER_FIELDS))
LINE_SCHEMA = _text_struct(sorted(LINE_FIELDS))


def envelope_schema(header_fields: list[str] | None = None, line_fields: list[str] | None = None) -> T.StructType:
    """The envelope schema restricted to the named header and line fields.

    ``None`` means every field; an empty line list leaves the line array out,
    so the parser skips it without building any line. The claim id is always
    read, since it decides whether a message is usable.
    """
    header = HEADER_SCHEMA if header_fields is None else _text_struct(sorted({"d504_01", *header_fields}))
    fields = [T.StructField("d504Bean", header, True)]
    if line_fields is None or line_fields:
        line = LINE_SCHEMA if line_fields is None else _text_struct(sorted(set(line_fields)))
        fields.append(T.StructField("d505BeanList", T.ArrayType(line, True), True))
    fields.append(T.StructField(CORRUPT_COLUMN, T.StringType(), True))
    return T.StructType(fields)


ENVELOPE_SCHEMA = envelope_schema()

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), True),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("arrival_time", T.TimestampType(), True),
])

# Header JSON as archived (one header object per line).
ARCHIVED_HEADER_SCHEMA = T.StructType(list(HEADER_SCHEMA.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])

DUMP_SCHEMA = T.StructType([
    T.StructField("dump_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

ARCHIVE_STAGING_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("record", T.StringType(), True),
    T.StructField("file_time", T.TimestampType(), True),
])

MONEY = T.DecimalType(18, 4)
# Amounts while they are read, summed and compared; only returned columns are MONEY.
AMOUNT = T.DecimalType(28, 4)
LARGEST_AMOUNT = 10.0**23
