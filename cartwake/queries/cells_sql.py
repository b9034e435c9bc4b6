"""DuckDB expression builders for cleaning and parsing raw values, shared by the reference SQL."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

RUN_DATE = "DATE '2024-01-16'"


def strip_whitespace(expr: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def blank_to_null(expr: str) -> str:
    """Trim whitespace and convert empty strings to null."""
    return f"nullif({strip_whitespace(expr)}, '')"


def key(expr: str) -> str:
    """Build a normalized join key. DuckDB lowercases per character, so dotted I and final sigma are special-cased."""
    dotted_i_replaced = f"replace({blank_to_null(expr)}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_replaced}, '(\pL)Σ($|\PL)', '\1ς\2', 'g'))"


def number(expr: str, sql_type: str) -> str:
    """Parse a decimal number as `sql_type`, returning null if it is malformed or out of range."""
    return f"TRY_CAST(nullif(regexp_extract({strip_whitespace(expr)}, '^{_NUMBER_PATTERN}$'), '') AS {sql_type})"


def count(expr: str) -> str:
    """Parse an integer, truncating any fractional part and defaulting to 0 for invalid values."""
    return f"coalesce(TRY_CAST(trunc({number(expr, 'DECIMAL(38,19)')}) AS BIGINT), 0)"


def parse_money(expr: str) -> str:
    """Parse a monetary amount to two decimal places, defaulting to 0 for invalid values."""
    return f"coalesce({number(expr, 'DECIMAL(18,2)')}, 0)"


def day(expr: str) -> str:
    """Parse a date from the first ten characters, returning null if it is invalid."""
    date_prefix = f"regexp_extract({strip_whitespace(expr)}, '^[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}}')"
    return f"TRY_CAST(regexp_replace(replace({date_prefix}, '/', '-'), '^0000', '') AS DATE)"


def to_ascii_digits(expr: str) -> str:
    """Convert full-width digits to ASCII."""
    return f"translate({expr}, '０１２３４５６７８９', '0123456789')"


def phone(expr: str) -> str:
    """Normalize a phone number to its last eight digits, returning null if it has fewer."""
    return f"nullif(regexp_extract(regexp_replace({to_ascii_digits(expr)}, '[^0-9]', '', 'g'), '.{{8}}$'), '')"


def total(amount: str, condition: str = "true") -> str:
    """Sum a monetary amount over the rows matching `condition`, returning 0 if there are none."""
    return f"CAST(coalesce(sum({amount}) FILTER ({condition}), 0) AS DECIMAL(28,2))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as a double, returning null if the denominator is 0."""
    return f"(CAST({numerator} AS DOUBLE) / nullif({denominator}, 0))"


def percentage(numerator: str, denominator: str) -> str:
    """Compute a percentage, returning 0 if the denominator is 0."""
    return f"coalesce(100 * {safe_divide(numerator, denominator)}, 0)"
