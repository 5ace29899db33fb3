"""SQL expressions for parsing CSV lines into fields and typed values.

Spark's ``from_csv`` needs the field count in advance and silently accepts unterminated quotes, so it can
neither count the fields in a line nor detect a truncated line.
"""

INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+\.[0-9]+"
_NUMBER_PATTERN = r"\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'(?:"[^"]*+")*+'
_CSV_FIELD_PATTERN = rf'{_QUOTED_PATTERN}(?:[^",][^,]*+)?+'


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def split_csv_line(line: str) -> str:
    """Split a CSV line into unquoted, untrimmed fields, returning null if a quote is unterminated.

    Quoting can only begin at the start of a field. Other quotes, and any text after a closing quote, are literal.
    """
    quoted_prefix = f"regexp_extract(field, r'{_QUOTED_PATTERN}', 0)"
    unescaped_prefix = (
        f"""replace(substring(field, 2, length({quoted_prefix}) - 2), '""', '"')"""
    )
    unquoted_field = f"""IF(field LIKE '"%', {unescaped_prefix} || substring(field, length({quoted_prefix}) + 1), field)"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {matches(line, f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+")}
        THEN transform(regexp_extract_all({line} || ',', r'({_CSV_FIELD_PATTERN}),'), field -> {unquoted_field})
    END"""


def parse_value(text: str, dtype: str) -> str:
    """Parse a field as the given Spark type, returning null if it is empty or malformed.

    A plain cast would also accept ``12f`` or ``NaN`` as a number and ``2023`` as a timestamp.
    """
    if dtype == "double":
        is_valid = matches(text, _NUMBER_PATTERN)
    elif dtype == "timestamp_ntz":
        is_valid = matches(text, _TIMESTAMP_PATTERN)
    else:
        is_valid = f"{text} <> ''"
    return f"try_cast(IF({is_valid}, {text}, NULL) AS {dtype})"
