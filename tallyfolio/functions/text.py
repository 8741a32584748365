"""String normalisation for tickers and other codes."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, upper

_OUTER_WHITESPACE_PATTERN = (
    r"^\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Unlike ``trim``, this also removes tabs and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def normalise_code(text: Column | str) -> Column:
    """Strip surrounding whitespace from a code and convert it to upper case."""
    return upper(strip(text))
