"""Unicode-aware text helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit

# Unicode whitespace and the separators U+001C to U+001F. The highest code point is U+3000 (ideographic space).
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. A plain ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def is_filled(text: Column) -> Column:
    """Check whether the string is neither null nor empty."""
    return text.isNotNull() & (text != "")
