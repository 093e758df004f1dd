"""Column expressions for building and tokenizing feature text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters: tab, line feed, space and all ASCII punctuation except the apostrophe.
WORD_SEPARATORS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n '

_WORD_PATTERN = f"[^{re.escape(WORD_SEPARATORS)}]+"


def concat_fields(
    *fields: Column, separator: str = "_", skip_nulls: bool = False
) -> Column:
    """Concatenate fields as strings. Any null makes the result null, unless nulls are skipped."""
    first, *rest = (field.cast("string") for field in fields)
    if skip_nulls:
        return F.concat_ws(separator, first, *rest)
    return F.concat(
        first, *(part for field in rest for part in (F.lit(separator), field))
    )


def normalized_text(text: Column | str) -> Column:
    """Lowercase the text, replacing null with an empty string."""
    return F.coalesce(F.lower(text), F.lit(""))


def stringify(value: Column, placeholder: str = "nan") -> Column:
    """Cast the value to a string, replacing null with ``placeholder``."""
    return F.coalesce(value.cast("string"), F.lit(placeholder))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, keeping order and duplicates. Empty if none, not null."""
    return F.regexp_extract_all(normalized_text(text), F.lit(_WORD_PATTERN), 0)
