"""Column expressions and staged column readers.

Each expression function takes a column name and returns a ``Column``
evaluated inside the JVM; no Python runs per row.  The ``with_parsed_*``
functions add the same readings to a DataFrame as staged columns, which is
cheaper when a reading repeats sub-results (use them for whole tables).
"""

from tidyframe.functions.text import normalize_text, null_tokens_to_null, normalize_name, NULL_TOKENS
from tidyframe.functions.dates import parse_date, parse_date_ts, with_parsed_dates, DATE_FORMATS
from tidyframe.functions.ids import coerce_id
from tidyframe.functions.amounts import parse_amount, number_words_value, is_number_words, with_parsed_amounts
from tidyframe.functions.tenure import years_between, tenure_tier, as_of_midnight

__all__ = [
    "normalize_text",
    "null_tokens_to_null",
    "normalize_name",
    "NULL_TOKENS",
    "parse_date",
    "parse_date_ts",
    "with_parsed_dates",
    "DATE_FORMATS",
    "coerce_id",
    "parse_amount",
    "number_words_value",
    "is_number_words",
    "with_parsed_amounts",
    "years_between",
    "tenure_tier",
    "as_of_midnight",
]
