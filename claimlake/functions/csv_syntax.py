"""Regex-based CSV parsing, with a single dialect for all files regardless of size or source.

Records end in LF or CRLF and empty lines are skipped. A field is quoted only if it starts with a quote.
All repetition is possessive, which keeps matching linear and avoids stack overflows on long input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_END_PATTERN = r"\r?\n"
# Fast path: most lines have no quotes and need not be matched field by field.
_FIELDS_PATTERN = rf'[^"\r\n]++|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+'
_RECORD_PATTERN = rf"\G(?:{_LINE_END_PATTERN})*+(?!\z)(?:({_FIELDS_PATTERN})(?:{_LINE_END_PATTERN}|\z)|(?s:.++))"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:{_FIELD_PATTERN}(?:,|{_LINE_END_PATTERN}))*+"{_QUOTED_CONTENT_PATTERN}\z'
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark, if present."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def has_unclosed_quote(text: Column) -> Column:
    """Whether text that begins between two records ends inside a quoted field."""
    return text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_records(text: Column) -> Column:
    """The text of each record. One that breaks off inside a quoted field is the last, and is empty."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)


def first_record(text: Column) -> Column:
    """Return the first raw record, or null if there is no complete record."""
    return F.nullif(F.regexp_extract(text, _RECORD_PATTERN, 1), F.lit(""))


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    content = F.regexp_extract(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', 1)
    suffix = F.substr(field, F.length(content) + 3)
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)


def parse_record(record: Column) -> Column:
    """Parse a record into an array of unquoted values."""
    return F.when(
        record.contains('"'), F.transform(split_fields(record), unquote)
    ).otherwise(F.split(record, ","))
