"""Column expressions for parsing raw CSV records and their field values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value formats used in source files. Timestamps are UTC.
TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm:ss"
VALUE_PATTERNS = {
    "int": r"-?[0-9]{1,9}",
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "boolean": r"(?i:true|false)",
    "timestamp": r"[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def build_field_pattern(delimiters: str) -> str:
    """Build a regex, valid in Java and Python, matching one field up to any of ``delimiters``.

    Only a leading quote starts a quoted field; a quote later in the field is a literal character.
    """
    return f'(?:"(?:[^"]++|"")*+"|(?!"))[^{re.escape(delimiters)}]*+'


def split_record(record: Column, separator: str) -> Column:
    """Split a record into a variable-length array of fields. Only empty fields become null.

    ``from_csv`` pads or truncates a record to its schema, which would hide a wrong field count.
    """
    # An unterminated quote consumes the rest of the record, so no text is skipped.
    pattern = f"(?s)({build_field_pattern(separator)}|.+){re.escape(separator)}"
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(separator)), F.lit(pattern), 1
    )
    raw_fields = F.when(record.contains('"'), regex_fields).otherwise(
        F.split(record, re.escape(separator))
    )
    return F.transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def get_field_by_name(name: str, header: Column | str, fields: Column | str) -> Column:
    """Return the field with this exact header name, or null if the name is not in the header."""
    return F.get(fields, (F.array_position(header, name) - 1).cast("int"))


def parse_as_type(value: Column, data_type: str) -> Column:
    """Parse the value as ``data_type``, returning null unless it strictly matches the format."""
    if data_type == "string":
        return value
    if data_type == "timestamp":
        parsed = F.try_to_timestamp(
            F.concat(value, F.lit("Z")), F.lit(TIMESTAMP_FORMAT + "X")
        )
    else:
        parsed = value.try_cast(data_type)
    return F.when(value.rlike(rf"\A(?:{VALUE_PATTERNS[data_type]})\z"), parsed)


def is_valid_for_type(value: Column, data_type: str) -> Column:
    """Return true if the value is null or a valid ``data_type``."""
    return value.isNull() | parse_as_type(value, data_type).isNotNull()
