"""Expressions that parse labels, weeks, game clocks and player measurements in source tables."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tacklewise.functions.parsing import full_match_sql

# Unit conversion factors and the reference year for computing ages.
CM_PER_FOOT = 30.48
CM_PER_INCH = 2.54
KG_PER_POUND = 0.453592
AGE_REFERENCE_YEAR = 2024


def tackle_class(made: str = "tackle", missed: str = "missed_tackle") -> Column:
    """Return 1 for a made tackle (even after a miss in the same play), 0 for a miss, else null."""
    return expr(f"CASE WHEN {made} = 1 THEN 1 WHEN {missed} = 1 THEN 0 END")


def is_play_not_nullified(nullified: str = "play_nullified_by_penalty") -> Column:
    """Return whether a play was not nullified by a penalty, or null if the flag is null."""
    return expr(f"{nullified} <> 'Y'")


def direction_code(direction: str = "play_direction") -> Column:
    """Encode an exact 'left' as 0 and everything else, including null, as 1."""
    return expr(f"IF({direction} = 'left', 0, 1)")


def file_week(file_name: str = "file_name") -> Column:
    """Extract N from a name ending in 'week_N.csv', so the week is independent of file order."""
    digits = rf"regexp_extract({file_name}, r'week_([0-9]{{1,2}})\.csv\z', 1)"
    return expr(f"int(nullif({digits}, ''))")


def is_file_in_weeks(weeks: Collection[int], file_name: str = "file_name") -> Column:
    """Check if ``file_week`` is in ``weeks``, using suffix predicates that push down to Parquet."""
    if not weeks or not all(0 <= week <= 99 for week in weeks):
        raise ValueError(f"Weeks have one or two digits, unlike {weeks}.")
    suffixes = sorted(
        {f"week_{week:0{width}}.csv" for week in weeks for width in (1, 2)}
    )
    return expr(
        " OR ".join(f"endswith({file_name}, '{suffix}')" for suffix in suffixes)
    )


def height_cm(height: str = "height") -> Column:
    """Convert a feet-inches string such as '6-4' to centimetres."""
    feet, inches = (
        f"try_cast(split_part({height}, '-', {part}) AS DOUBLE)" for part in (1, 2)
    )
    is_valid = full_match_sql(height, "[0-9]{1,2}-[0-9]{1,2}")
    return expr(
        f"IF({is_valid}, {feet} * {CM_PER_FOOT}D + {inches} * {CM_PER_INCH}D, NULL)"
    )


def weight_kg(pounds: str = "weight") -> Column:
    """Convert pounds to kilograms. A weight of 0 means unknown and becomes null."""
    return expr(f"nullif({pounds}, 0) * {KG_PER_POUND}D")


def birth_year(birth_date: str = "birth_date") -> Column:
    """Extract the year from a valid date in strict 'yyyy-MM-dd' format."""
    is_iso_date = full_match_sql(birth_date, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return expr(f"IF({is_iso_date}, year(try_cast({birth_date} AS DATE)), NULL)")


def age(birth_date: str = "birth_date", year: int = AGE_REFERENCE_YEAR) -> Column:
    """Return the age at the end of ``year``."""
    return year - birth_year(birth_date)


def clock_seconds(clock: str = "game_clock") -> Column:
    """Convert 'minutes:seconds' to seconds. Extra fields are ignored; ranges are not validated."""
    minutes, seconds = (
        f"try_cast(split_part({clock}, ':', {part}) AS INT)" for part in (1, 2)
    )
    is_valid = full_match_sql(clock, "(?s)[0-9]{1,4}:[0-9]{1,4}(?::.*+)?")
    return expr(f"IF({is_valid}, {minutes} * 60 + {seconds}, NULL)")
