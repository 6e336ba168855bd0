"""Parse strings into typed values. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

DECIMAL_CHARACTERS = ".0123456789-+eE "
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?"
)


def full_match_sql(column: str, pattern: str) -> str:
    """Build a SQL predicate that checks whether the entire string matches ``pattern``."""
    return rf"{column} RLIKE r'\A(?:{pattern})\z'"


def finite(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and maps the rest to NaN, evaluating the input once.
    return expr(f"nanvl({column} % double('inf'), NULL)")


def number(column: str) -> Column:
    """Parse a decimal string as a finite double, allowing a sign, exponent and surrounding spaces.

    A plain cast would also accept '1d' and hexadecimal strings, so other characters are rejected.
    """
    is_decimal = f"trim(LEADING '{DECIMAL_CHARACTERS}' FROM {column}) = ''"
    return finite(f"IF({is_decimal}, try_cast({column} AS DOUBLE), NULL)")


def parse_csv_field(column: str, type_name: str) -> Column:
    """Parse a raw CSV field as ``type_name``. 'NA', empty and non-finite values become null."""
    if type_name == "double":
        return number(column)
    if type_name == "timestamp_ntz":
        is_valid = full_match_sql(column, TIMESTAMP_PATTERN)
    else:
        is_valid = f"{column} NOT IN ('NA', '')"
    return expr(f"IF({is_valid}, try_cast({column} AS {type_name}), NULL)")
