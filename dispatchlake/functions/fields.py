"""Expressions over the text fields of a call: splitting, scrubbing, labels, fire test, JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dispatchlake.schema import CALL_FIELDS, JSON_NAMES

# A trailing run of commas (empty trailing fields are not fields).
TRAILING_COMMAS = r",+\z"

# A field delimiter: a comma with an even number of double quotes between it and the
# end of the line. Possessive quantifiers keep the look-ahead from backtracking.
FIELD_DELIMITER = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'

# Characters deleted from a raw call type to form its frequency label:
# double quote, hyphen, vertical bar and comma.
DELETED_LABEL_CHARS = '"-|,'

# Text that replaces every apostrophe in stored fields.
ESCAPED_APOSTROPHE = "[esc quote]"

# A fire call: the whole single-line value holds the word "fire" in any case, bounded by
# the value's edge or a character that is not a letter, digit or underscore of any script.
# Only ASCII letters are matched in either case, so no other script's letter stands for one.
FIRE_PATTERN = r"(?i)\A.*(?<![\p{L}\p{Nd}_])fire(?![\p{L}\p{Nd}_]).*\z"

# Number of leading characters of the call time that form the day key.
DAY_KEY_LENGTH = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_line(line: Column | str) -> Column:
    """Split a feed line into its positional fields.

    A trailing run of commas is removed first, then the line is split at each comma
    followed by an even number of double quotes. Quotes stay in the values, nothing is
    trimmed, and a blank line is a single empty field.
    """
    return F.split(F.regexp_replace(_col(line), TRAILING_COMMAS, ""), FIELD_DELIMITER, -1)


def field_at(parts: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, the empty string when the line is shorter."""
    return F.coalesce(F.get(_col(parts), index), F.lit(""))


def strip_quotes(value: Column | str) -> Column:
    """Delete every double quote."""
    return F.translate(_col(value), '"', "")


def escape_apostrophes(value: Column | str) -> Column:
    """Replace every ASCII apostrophe with the literal escape text."""
    return F.replace(_col(value), F.lit("'"), F.lit(ESCAPED_APOSTROPHE))


def cleanse_label(call_type: Column | str) -> Column:
    """Frequency label: the raw call type with the four noise characters deleted.

    Nothing is trimmed or case-folded; null stays null.
    """
    return F.translate(_col(call_type), DELETED_LABEL_CHARS, "")


def is_fire(call_type: Column | str) -> Column:
    """True when the raw call type names a fire; false for null."""
    return F.coalesce(_col(call_type).rlike(FIRE_PATTERN), F.lit(False))


def day_key(date_time: Column | str) -> Column:
    """Text day key: the first ten characters of the call time, null when shorter."""
    c = _col(date_time)
    return F.when(F.char_length(c) >= DAY_KEY_LENGTH, F.substring(c, 1, DAY_KEY_LENGTH))


def call_json(columns: dict[str, Column | str] | None = None) -> Column:
    """Compact JSON object of a call with the record's JSON field names, nulls kept.

    ``columns`` maps record field names to the columns holding them; by default each
    field is read from the column of the same name.
    """
    columns = columns or {}
    fields = [_col(columns.get(f, f)).alias(JSON_NAMES[f]) for f in CALL_FIELDS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
