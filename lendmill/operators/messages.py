"""Loan requests as JSON messages: ``{"id": 5, "loan_amnt": 1200, "purpose": "car"}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

from lendmill.functions.numeric import truncate_to_bigint

# Nearly all messages have exactly this layout, and substring extraction is several times faster than JSON parsing.
_INTEGER_PATTERN = "(?:0|[1-9][0-9]{0,17})"
_FAST_PATH_PATTERN = rf'\A\{{"id": ?{_INTEGER_PATTERN}, ?"loan_amnt": ?{_INTEGER_PATTERN}, ?"purpose": ?"[\w ]*"\}}\z'

# ``from_json`` is lenient in two ways that matter here: it treats 5 and "5" alike, and it ignores trailing
# content after the first value. To distinguish strings, every JSON string in a payload, including keys, is
# prefixed with "s_". To detect trailing content, the payload is wrapped in an array followed by a sentinel.
# The sentinel's key has no prefix, so it cannot come from the payload, and it is the second element only
# if the payload contains exactly one value.
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?+)'
_STRING_PREFIX = "s_"
_ENVELOPE_SCHEMA = "items array<struct<s_id: string, s_loan_amnt: string, s_purpose: string, marker: boolean>>, broken string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def encode_requests(loans: DataFrame) -> DataFrame:
    """Encode each loan as a JSON scoring request in ``payload``, truncating the amount to an integer."""
    request = struct(
        "id", truncate_to_bigint(col("loan_amnt")).alias("loan_amnt"), "purpose"
    )
    return loans.select(
        to_json(request, {"ignoreNullFields": "false"}).alias("payload")
    )


def decode_requests(messages: DataFrame) -> DataFrame:
    """Add ``parse_status``, ``loan_id``, ``loan_amnt`` and ``purpose`` from ``payload``, in a batch or a stream.

    The status is "malformed" unless the payload is exactly one strict JSON object, "no_id" if it has no
    id, "bad_id" if the id is not a 64-bit JSON integer, and otherwise "ok". A field of the wrong type becomes
    null without affecting the others. For duplicate keys, the last value is used.
    """
    payload = col("payload")
    request = when(
        payload.rlike(_FAST_PATH_PATTERN), _parse_fast_path(payload)
    ).otherwise(_parse_json(payload))
    # Use a generator so the payload is parsed once; a projection would be inlined into every downstream filter.
    return messages.select("*", inline(array(request)))


def requests_with_id(messages: DataFrame) -> DataFrame:
    """Return the decoded messages that have a ``loan_id``, dropping the payload and parse status."""
    return (
        decode_requests(messages)
        .filter(col("loan_id").isNotNull())
        .drop("payload", "parse_status")
    )


def _request_struct(
    status: Column, loan_id: Column, amount: Column, purpose: Column
) -> Column:
    return struct(
        status.alias("parse_status"),
        loan_id.try_cast("bigint").alias("loan_id"),
        amount.try_cast("bigint").alias("loan_amnt"),
        purpose.alias("purpose"),
    )


def _parse_fast_path(payload: Column) -> Column:
    loan_id, amount = (
        substring_index(substring_index(payload, ",", position), ":", -1)
        for position in (1, 2)
    )
    return _request_struct(
        lit("ok"),
        loan_id,
        amount,
        substring_index(substring_index(payload, '"', -2), '"', 1),
    )


def _parse_json(payload: Column) -> Column:
    prefixed = regexp_replace(payload, _JSON_STRING_PATTERN, f'"{_STRING_PREFIX}$1')
    envelope = from_json(
        concat(lit('{"items":['), prefixed, lit(',{"marker":true}]}')),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    # Bind the envelope to a lambda variable so it is parsed once, however often it is referenced.
    return get(transform(array(envelope), _unwrap_envelope), 0)


def _unwrap_envelope(envelope: Column) -> Column:
    items = envelope["items"]
    is_well_formed = (
        envelope["broken"].isNull() & (size(items) == 2) & get(items, 1)["marker"]
    )
    fields = when(is_well_formed, get(items, 0))
    loan_id = fields["s_id"]
    purpose = fields["s_purpose"]
    status = (
        when(fields.isNull(), "malformed")
        .when(loan_id.isNull(), "no_id")
        .when(loan_id.try_cast("bigint").isNull(), "bad_id")
        .otherwise("ok")
    )
    purpose_text = when(
        purpose.startswith(_STRING_PREFIX),
        substr(purpose, lit(len(_STRING_PREFIX) + 1)),
    )
    return _request_struct(status, loan_id, fields["s_loan_amnt"], purpose_text)
