"""Strict JSON parsing built on Spark's variant type.

Variants are used instead of `from_json` because they distinguish a missing key from a JSON null
and a string from a number, and preserve the precision of plain decimals.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Matches everything up to the next unquoted number (group 1), then that number (group 2).
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d.eE+-]++)'
# Matches an unquoted number with an exponent, with a fraction and over 14 digits, or with over
# 38 digits. May also match inside strings.
_INEXACT_NUMBER = r"[:,\[\s-]\d++(?:[eE]|\.\d++(?:[eE]|(?<=[\d.]{16}))|(?<=\d{39}))"
# Matches everything up to the next unquoted number of over 900 characters (group 1), then that
# number if it is valid.
_NEXT_LONG_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|[\d.eE+-]{1,900}+(?![\d.eE+-]))*+)'
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?![\d.eE+-])"
)

# Maps the first two letters of a parsed value's Spark SQL type to its JSON type.
_JSON_TYPES = {
    "OB": "object",
    "AR": "array",
    "ST": "string",
    "BI": "number",
    "DE": "number",
    "DO": "number",
    "BO": "boolean",
    "VO": "null",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure Spark to use the last value of a duplicate key instead of rejecting the document.

    This is only available as a session setting. `build_session` already enables it; this function
    covers sessions created elsewhere.
    """
    if spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) != "true":
        logger.info("setting %s for this session", ALLOW_DUPLICATE_KEYS_CONF)
        spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")


def parse_document(text: Column) -> Column:
    """Parse all of `text` as a single JSON value, returning null if it is invalid.

    Spark rejects unquoted numbers of over 1,000 digits, so a failed parse is retried with such
    numbers replaced by infinity. As with any double, `quote_numbers` can recover the original
    literal. Values nested about 1,000 levels deep still exceed Spark's parser limit.
    """
    sanitized_text = F.regexp_replace(text, _NEXT_LONG_NUMBER, "$1 1e999")
    return F.coalesce(_parse_strict(text), _parse_strict(sanitized_text))


def _parse_strict(text: Column) -> Column:
    """Parse `text`, returning null unless it contains exactly one JSON value.

    Spark stops after the first value and ignores trailing content. To detect that, the text is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as the
    second element only if the text is exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    parsed_pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def extract_value(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "string") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(pair, "$[0]", "variant"))

    # Bind the parsed pair to a lambda variable so the text is parsed only once.
    return F.transform(F.array(parsed_pair), extract_value)[0]


def may_hold_inexact_number(text: Column) -> Column:
    """Check whether the JSON `text` may contain a number that loses precision when parsed.

    False means that every number is an integer or round-trips through a double.
    """
    return text.rlike(_INEXACT_NUMBER)


def quote_numbers(text: Column, prefix: str = "") -> Column:
    """Convert each number in well-formed JSON to a string of `prefix` plus its original literal."""
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{prefix}$2"')


def unquote_numbers(text: Column, prefix: str) -> Column:
    """Reverse `quote_numbers`. `prefix` must be alphanumeric and absent from original strings."""
    return F.regexp_replace(text, f'"{prefix}([^"]++)"', "$1")


def json_type(value: Column) -> Column:
    """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    type_map = F.create_map(
        *(F.lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    return type_map[F.substring(F.schema_of_variant(value), 1, 2)]


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
