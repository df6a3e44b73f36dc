"""Column functions for SQL text dumps: split a ``values (...)`` tuple and clean its literals.

A tuple holds single-quoted strings (an apostrophe doubled inside), bare
numbers, ``null`` and ``to_date('v', 'f')`` calls. Splitting is one regular
expression evaluated by the JVM in a single left-to-right pass: with a comma
put in front of the tuple, every value is a comma followed by a run of
quoted strings, parenthesised calls (quotes inside respected) and other
characters, so commas inside quotes or a call's parentheses never split.
Possessive quantifiers keep the pass linear in the line length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text between the first '(' and the last ')' of a values line.
TUPLE_PATTERN = r"(?s)^[^(]*\((.*)\)[^)]*$"

# One value: a separator comma, then quoted strings, parenthesised calls and
# plain characters up to the next separator. A stray quote or parenthesis is
# taken as a plain character.
VALUE_PATTERN = r",\s*((?:'(?:[^']|'')*+'|\((?:'(?:[^']|'')*+'|[^()'])*+\)|[^,'()]|['()])*+)"

TO_DATE_PATTERN = r"^(?i)to_date\s*\(\s*'((?:[^']|'')*+)'"
QUOTED_PATTERN = r"^'((?:[^']|'')*+)'$"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def tuple_text(line: Column) -> Column:
    return F.regexp_extract(line, TUPLE_PATTERN, 1)


def split_tuple(line: Column) -> Column:
    """The raw value texts of a values line, trimmed, quotes still present."""
    prefixed = F.concat(F.lit(","), tuple_text(line))
    return F.transform(F.regexp_extract_all(prefixed, F.lit(VALUE_PATTERN), 1), _trim)


def unquote(c: Column) -> Column:
    """Undo doubled apostrophes."""
    return F.replace(c, F.lit("''"), F.lit("'"))


def clean_literal(piece: Column) -> Column:
    """A raw dump value reduced to its plain text.

    ``to_date('v', 'f')`` gives v; a quoted string gives its content with
    doubled apostrophes undone; anything else (``null`` included) stays as
    trimmed text.
    """
    return (
        F.when(piece.rlike(TO_DATE_PATTERN), unquote(F.regexp_extract(piece, TO_DATE_PATTERN, 1)))
        .when(piece.rlike(QUOTED_PATTERN), unquote(F.regexp_extract(piece, QUOTED_PATTERN, 1)))
        .otherwise(_trim(piece))
    )


def clean_literals(pieces: Column) -> Column:
    return F.transform(pieces, clean_literal)
