"""Parse numbers and months from raw export strings. Malformed input returns null instead of raising an error."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    expr,
    find_in_set,
    forall,
    length,
    lit,
    lower,
    make_date,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring,
    when,
)

from lendmill.functions.numeric import finite_or_null
from lendmill.functions.sqltext import array_of, quoted

# Stricter than Spark's cast, which also accepts "NaN", "12d" and "0x1p3". Possessive quantifiers keep
# matching linear-time on long strings.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_NUMBER_PARTS_PATTERN = r"\A *+[+-]?+([0-9]*+)\.?+([0-9]*+)[eE]?+([+-]?+[0-9]*+)"

# Plain decimal notation. With at most nine integer digits, the value fits every supported numeric type.
_PLAIN_NUMBER_PATTERN = r"[0-9]{1,9}+(?:\.[0-9]*+)?+"
_PLAIN_INTEGER_PATTERN = r"[0-9]{1,9}+(?:\.0*+)?+"

# Matches digits after roughly the first fourteen. Zeroing them stops a double from rounding up to the next integer.
_EXCESS_DIGIT_PATTERN = r"((?:[1-9][0-9.]{13}|\G(?!\A))\.?)[0-9]"
_ZERO_DIGIT_REPLACEMENT = r"$1\0"

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_MONTH_PATTERN = rf"\A(?i:{'|'.join(_MONTHS)})-(?!0000)[0-9]{{4}}\z"


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse decimal or scientific notation as a "double", "float" or "int"; null if malformed or out of range.

    Integers are truncated toward zero, so "12.0" and "12.7" both return 12.
    """
    if data_type == "int":
        value = _truncate_to_int(text)
    else:
        value = finite_or_null(text.try_cast(data_type))
    return when(text.rlike(_NUMBER_PATTERN), value)


def has_fraction(text: Column) -> Column:
    """Return whether a numeric string has a nonzero fractional part, however small."""
    integer_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PARTS_PATTERN, i) for i in (1, 2, 3)
    )
    n_digits = length(rtrim(concat(integer_part, fraction), lit("0")))
    return (n_digits > 0) & (
        n_digits > length(integer_part) + coalesce(exponent.try_cast("double"), lit(0))
    )


def _truncate_to_int(text: Column) -> Column:
    truncated = when(
        octet_length(text) > 15,
        regexp_replace(text, _EXCESS_DIGIT_PATTERN, _ZERO_DIGIT_REPLACEMENT),
    ).otherwise(text)
    return truncated.try_cast("double").try_cast("int")


def all_plain_or_null(columns: Sequence[str], data_type: str) -> Column:
    """Check cheaply that ``parse_number`` would not reject or truncate any value. Non-plain formats fail the check."""
    joined = array_join(array_of(columns, "string"), ";", null_replacement="0")
    return _matches_delimited_list(
        joined,
        _PLAIN_INTEGER_PATTERN if data_type == "int" else _PLAIN_NUMBER_PATTERN,
        len(columns),
    )


def all_numeric(column_types: Mapping[str, str]) -> Column:
    """Return whether ``parse_number`` can parse every column in ``column_types`` as its target type.

    A single regex match on the concatenated values handles almost every row and is much cheaper than one match
    per column. Only rows containing a non-plain format fall back to per-value validation.
    """
    joined = expr("concat(" + ", ';', ".join(map(quoted, column_types)) + ")")
    all_valid = joined.isNotNull()
    for data_type in sorted(set(column_types.values())):
        all_valid &= _all_parseable(
            [name for name in column_types if column_types[name] == data_type],
            data_type,
        )
    return (
        _matches_delimited_list(
            joined, _PLAIN_NUMBER_PATTERN, len(column_types)
        ).eqNullSafe(True)
        | all_valid
    )


def _matches_delimited_list(joined: Column, item_pattern: str, n_items: int) -> Column:
    return joined.rlike(rf"\A{item_pattern}(?:;{item_pattern}){{{n_items - 1}}}\z")


def _all_parseable(columns: list[str], data_type: str) -> Column:
    return forall(
        array_of(columns, "string"),
        lambda text: parse_number(text, data_type).isNotNull(),
    )


def parse_number_unchecked(column: str, data_type: str) -> Column:
    """Parse like ``parse_number`` but skip validation, for rows that have already passed ``all_numeric``."""
    if data_type != "int":
        return expr(f"try_cast({quoted(column)} AS {data_type})")
    identifier = quoted(column)
    truncated = f"if(octet_length({identifier}) > 15, regexp_replace({identifier}, r'{_EXCESS_DIGIT_PATTERN}', r'{_ZERO_DIGIT_REPLACEMENT}'), {identifier})"
    return expr(f"try_cast(try_cast({truncated} AS double) AS int)")


def parse_month(text: Column) -> Column:
    """Parse a month like "Dec-2015" to its first day. Case-insensitive; surrounding characters are not allowed."""
    month = find_in_set(lower(substring(text, 1, 3)), lit(",".join(_MONTHS)))
    year = substring(text, 5, 4).try_cast("int")
    return make_date(when(text.rlike(_MONTH_PATTERN), year), month, lit(1))
