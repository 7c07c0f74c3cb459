"""Parse raw string cells into nulls, timestamps and numbers.

Spark's built-in casts are too lenient for billing data: they parse ``5d`` as 5 and ``2024``
as a timestamp. Each parser here validates the format of a cell before casting it.
"""

import re
from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.runtime.session import temporary_settings

# Source-specific timestamp formats, separated by semicolons, such as "MM/DD/YYYY;d.M.yyyy[ H:mm]".
TIME_FORMATS_SETTING = "spark.claimlake.timeFormats"

# Missing-value tokens written by spreadsheets and export tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_ISO = "ISO"
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?+"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+ *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"


def quoted(name: str) -> str:
    """Quote a column name that comes from data and may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def nullify_missing(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace missing-value tokens with null, by default in all string columns."""
    target_columns = (
        {name for name, dtype in df.dtypes if dtype == "string"}
        if columns is None
        else set(columns)
    )
    tokens_sql = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    max_token_length = max(map(len, MISSING_TOKENS))

    def build_select_expr(name: str) -> str:
        cell = quoted(name)
        # The length check short-circuits for ids, timestamps and long notes, avoiding a hash lookup.
        is_present = (
            f"octet_length({cell}) > {max_token_length} OR {cell} NOT IN ({tokens_sql})"
        )
        return (
            f"CASE WHEN {is_present} THEN {cell} END AS {cell}"
            if name in target_columns
            else cell
        )

    return df.selectExpr(*map(build_select_expr, df.columns))


def use_time_formats(
    spark: SparkSession, formats: Iterable[str]
) -> AbstractContextManager:
    """Enable additional timestamp formats for jobs, reports and streams started within this context.

    A format is a Spark datetime pattern, with ``Y`` and ``D`` accepted as aliases for ``y`` and ``d``.
    """
    return temporary_settings(
        spark, {TIME_FORMATS_SETTING: ";".join([*get_time_formats(spark), *formats])}
    )


def get_time_formats(spark: SparkSession) -> list[str]:
    """Return the session's timestamp formats other than ISO-8601, in the order they are tried."""
    return list(filter(None, spark.conf.get(TIME_FORMATS_SETTING, "").split(";")))


def to_time(cell: Column) -> Column:
    """Parse a timestamp as ISO-8601 or with the first matching session format. Return null if none matches."""
    return F.coalesce(*_parse_timestamp_candidates(cell).values())


def format_of_time(cell: Column) -> Column:
    """Return the format that ``to_time`` uses for a cell: the pattern as configured, or ``ISO``."""
    return F.coalesce(
        *(
            F.when(parsed.isNotNull(), name)
            for name, parsed in _parse_timestamp_candidates(cell).items()
        )
    )


def to_iso_timestamp(cell: Column) -> Column:
    """Normalise custom-format timestamps to ISO-8601 so any session can parse them. Other cells are unchanged."""
    utc_timestamp = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(to_time(cell)),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    return F.when(format_of_time(cell) != _ISO, utc_timestamp.cast("string")).otherwise(
        cell
    )


def _parse_timestamp_candidates(cell: Column) -> dict[str, Column]:
    return {_ISO: _parse_iso_timestamp(cell)} | {
        name: _parse_timestamp_with_format(cell, name)
        for name in get_time_formats(SparkSession.active())
    }


def _parse_iso_timestamp(cell: Column) -> Column:
    """Parse an ISO-8601 date or timestamp, assuming UTC if it has no offset."""
    with_zone = (
        F.when(
            cell.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), cell
        )
        .when(
            cell.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            F.concat(cell, F.lit("Z")),
        )
        .when(cell.rlike(rf"\A{_DATE_PATTERN}\z"), F.concat(cell, F.lit("T00:00:00Z")))
    )
    return with_zone.try_cast("timestamp")


def _parse_timestamp_with_format(cell: Column, time_format: str) -> Column:
    """Parse the entire cell as a UTC timestamp. Return null on a mismatch or outside the years 1 to 9999."""
    pattern = re.sub(
        r"('[^']*')|[YD]", lambda match: match[1] or match[0].lower(), time_format
    )
    parsed = F.try_to_timestamp(F.concat(cell, F.lit("|Z")), F.lit(f"{pattern}'|'X"))
    min_time, max_time = (
        F.lit(bound).cast("timestamp")
        for bound in ("0001-01-01T00:00:00Z", "9999-12-31T23:59:59.999999Z")
    )
    return F.when(parsed.between(min_time, max_time), parsed)


def is_number(cell: Column) -> Column:
    """Check whether a cell is a plain decimal number, with an optional sign, exponent and padding."""
    return cell.rlike(_NUMBER_PATTERN)


def to_number(cell: Column) -> Column:
    """Parse a number as a double. Return null for anything else, such as ``$5.00`` or ``inf``."""
    return F.when(is_number(cell), cell.try_cast("double"))


def to_whole_number(cell: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent. Return null for anything else."""
    return F.when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("bigint"))


def to_amount(cell: Column) -> Column:
    """Parse a monetary amount, defaulting to 0 if it is missing or invalid."""
    # Adding zero normalises -0.0 to 0.0, so that equal amounts are also equal as keys.
    return F.coalesce(to_number(cell) + 0.0, F.lit(0.0))
