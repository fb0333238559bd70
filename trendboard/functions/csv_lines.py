"""Column expressions for strict parsing of CSV lines in delivered files.

Spark's CSV parser silently repairs stray and unclosed quotes. Deliveries need strict validation
so that malformed lines can be returned to the sender.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendboard.schema import BYTE_ORDER_MARK, HEADER_MARKER, RAW_COLUMNS

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"(?:{_FIELD},){{{len(RAW_COLUMNS) - 1}}}{_FIELD}"
_LINE = rf"\A{_RECORD}\z"
# Within a file, only a quoted field may contain a line break.
_RECORD_OR_LINE = _RECORD.replace('[^",]', r'[^",\r\n]') + r"(?![^\r\n])|[^\r\n]++"


def is_header(line: Column) -> Column:
    """Return whether the line is a header, with or without a byte order mark."""
    return line.startswith(f"{HEADER_MARKER},") | line.startswith(
        f"{BYTE_ORDER_MARK}{HEADER_MARKER},"
    )


def is_well_formed(line: Column) -> Column:
    """Return whether the line has twelve fields, each without quotes or fully quoted with inner quotes doubled."""
    return line.rlike(_LINE)


def split_fields(line: Column) -> Column:
    """Split a line into its twelve fields, preserving quotes. Return null if the line is malformed."""
    quoted = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    n_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    unquoted = F.when(n_commas == len(RAW_COLUMNS) - 1, F.split(line, ","))
    return F.when(line.contains('"'), F.when(is_well_formed(line), quoted)).otherwise(
        unquoted
    )


def split_records(file_text: Column) -> Column:
    """Split a file into well-formed, possibly multiline records, falling back to single lines where none matches."""
    return F.regexp_extract_all(
        F.ltrim(file_text, F.lit(BYTE_ORDER_MARK)), F.lit(_RECORD_OR_LINE), 0
    )


def fields_to_columns(fields: Column, keep_empty: bool = False) -> list[Column]:
    """Map the result of ``split_fields`` to the raw columns by position.

    Empty fields become null. With ``keep_empty``, quoted empty fields become empty strings instead.
    """
    null_values = [""] if keep_empty else ["", '""']
    return [
        _unquote(fields[position], null_values).alias(name)
        for position, name in enumerate(RAW_COLUMNS)
    ]


def _unquote(field: Column, null_values: list[str]) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin(null_values), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
