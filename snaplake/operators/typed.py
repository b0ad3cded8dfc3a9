"""Strict, schema-driven parsing of JSON lines into typed controller records.

Spark's JSON readers are forgiving: they coerce numbers to text, read "2016" as a date, ignore
trailing text and accept single quotes. The register's fixed record schema is strict, so each line is
parsed whole into a VARIANT (which exposes trailing text, single quotes and repeated keys) and read
once more, streaming, into the fixed layout with every leaf kept as a VARIANT; `schema_of_variant`
then reports the JSON type actually present at each leaf. Everything runs in the JVM inside
generated code; no Python touches the rows.

A line is accepted when:
  * it is exactly one JSON object: no trailing text, no single quotes, no repeated key;
  * every leaf of the fixed schema is absent, null or of its declared type, with no coercion
    (integers fit in 32 bits, lists hold non-null strings, objects are objects);
  * `company_number` (a string) and `data` (an object) are present and not null;
  * its dates are real yyyy-M-d dates.
The first rule broken names the `reason`: malformed_json, type_mismatch, missing_required, bad_date.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.dates import lenient_date
from snaplake.registry import FLAT_LAYOUT, RECORD_OBJECTS, VALIDATED_ONLY

REASON_MALFORMED = "malformed_json"
REASON_TYPE = "type_mismatch"
REASON_MISSING = "missing_required"
REASON_BAD_DATE = "bad_date"
REASONS = [REASON_MALFORMED, REASON_TYPE, REASON_MISSING, REASON_BAD_DATE]

_PARSED = "_parsed"

# Variant type names, as reported by schema_of_variant, that each declared kind accepts.
_ACCEPTED_TYPES = {
    "string": ("STRING", "VOID"),
    "boolean": ("BOOLEAN", "VOID"),
    "int": ("BIGINT", "VOID"),
    "string_list": ("ARRAY<STRING>", "ARRAY<VOID>", "VOID"),
}


def parse_json_once(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse `value` into a VARIANT column `_parsed`, exactly once per row.

    The text is wrapped as `[<text>,<hash of the text>]`, so that trailing text after the object
    becomes a parse error. Text that closes the list itself, such as `{...},0] more`, would have to
    hold its own hash to pass for a single object.
    """
    text = F.col(value_col)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    return _once(df, wrapped.alias(_PARSED))


def _is_single_object(value_col: str) -> Column:
    p = F.col(_PARSED)
    closed = F.try_variant_get(p, "$[1]", "bigint") == F.xxhash64(value_col)
    return p.isNotNull() & F.col(value_col).startswith("{") & F.coalesce(closed, F.lit(False))


def _checked_leaves() -> list[tuple[str, str]]:
    """Every (path, kind) of a scalar or list leaf that the fixed schema checks."""
    out = [("company_number", "string")] + [(leaf, kind) for _, leaf, kind in FLAT_LAYOUT[1:]]
    return out + list(VALIDATED_ONLY)


# The typed record as the register's nested layout (dates kept as text).
RECORD_DDL = (
    "company_number string, data struct<name: string, kind: string, etag: string, ceased: boolean, "
    "ceased_on: string, notified_on: string, country_of_residence: string, nationality: string, "
    "natures_of_control: array<string>, statement: string, "
    "name_elements: struct<forename: string, surname: string, title: string>, "
    "date_of_birth: struct<month: int, year: int>, "
    "address: struct<address_line_1: string, address_line_2: string, country: string, locality: string, "
    "postal_code: string, premises: string>, "
    "identification: struct<country_registered: string, legal_authority: string, legal_form: string, "
    "place_registered: string, registration_number: string>, "
    "verification_details: struct<appointment_verification_statement_date: string, "
    "appointment_verification_statement_due_on: string, anti_money_laundering_supervisory_bodies: array<string>>, "
    "links: struct<self: string>>"
)

# The same layout with every leaf read as a VARIANT: one streaming JSON read gives each leaf's value
# with its JSON type intact, while an object-valued field holding anything but an object marks the
# line as corrupt.
_LEAF_TYPES = r": (string|boolean|int|array<string>)(?=[,>])"
_VARIANT_DDL = re.sub(_LEAF_TYPES, ": variant", RECORD_DDL).replace("company_number string", "company_number variant")
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}


def _leaf(path: str) -> Column:
    c = F.col("_j")
    for part in path.split("."):
        c = c.getField(part)
    return c


def _once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row, however many later steps and filters read them.

    A one-row generator holds them: the optimizer neither copies it into later projections nor pushes
    filters on its columns through it.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(*columns))))


def _all_leaves(ok: Callable[[Column], Column], *kinds: str) -> Column:
    """True when each leaf of these kinds is absent or passes `ok`.

    The leaves are checked as a list, not by an expression each: the JVM only compiles small methods, and
    one written out for every leaf would be interpreted for every line.
    """
    leaves = F.array(*[_leaf(path) for path, kind in _checked_leaves() if kind in kinds])
    return F.forall(leaves, lambda leaf: leaf.isNull() | ok(leaf))


def _reason() -> Column:
    """The first rule that a line breaks, null when it is accepted."""
    of_type = lambda kind: lambda leaf: F.schema_of_variant(leaf).isin(*_ACCEPTED_TYPES[kind])
    is_null = lambda leaf: F.schema_of_variant(leaf) == "VOID"
    fits = lambda leaf: F.try_variant_get(leaf, "$", "int").isNotNull() | is_null(leaf)
    has_null = lambda leaf: F.coalesce(F.exists(F.try_variant_get(leaf, "$", "array<string>"), lambda item: item.isNull()), F.lit(False))
    types_ok = (
        _all_leaves(of_type("string"), "string", "date")
        & _all_leaves(of_type("boolean"), "boolean")
        & _all_leaves(lambda leaf: of_type("int")(leaf) & fits(leaf), "int")
        & _all_leaves(lambda leaf: of_type("string_list")(leaf) & ~has_null(leaf), "string_list")
    )
    is_date = lambda leaf: lenient_date(F.try_variant_get(leaf, "$", "string")).isNotNull() | is_null(leaf)
    number = F.col("_j.company_number")
    return (
        F.when(~F.col("_single"), F.lit(REASON_MALFORMED))
        .when(F.col("_j._corrupt").isNotNull() | ~types_ok, F.lit(REASON_TYPE))
        .when(number.isNull() | is_null(number) | F.col("_j.data").isNull(), F.lit(REASON_MISSING))
        .when(~_all_leaves(is_date, "date"), F.lit(REASON_BAD_DATE))
    )


def classify_lines(df: DataFrame, value_col: str = "value", keep_parsed: bool = False) -> DataFrame:
    """Judge each (already trimmed, non-blank) line against the fixed schema.

    Adds `reason` (null when accepted), `company_number` and `data` (the typed record; null unless
    accepted). Other columns pass through; `keep_parsed` also keeps `_parsed`.

    Four steps, each computed once per line: the whole-line parse (is it exactly one object?), one
    streaming read of the fixed layout with VARIANT leaves, the verdict and the typed record.
    """
    read = F.from_json(F.col(value_col), _VARIANT_DDL + ", _corrupt string", _JSON_OPTIONS)
    staged = _once(parse_json_once(df, value_col), _is_single_object(value_col).alias("_single"), read.alias("_j"))
    judged = _once(staged, _reason().alias("reason"))
    # For an accepted line every leaf holds exactly its declared JSON type, so one cast of the
    # parsed object to the typed layout copies the values without coercion.
    record = F.when(F.col("reason").isNull(), F.try_variant_get(F.col(_PARSED), "$[0]", RECORD_DDL))
    return _once(judged, record.alias("_record")).select(
        *[F.col(c) for c in df.columns],
        "reason",
        F.col("_record.company_number").alias("company_number"),
        F.col("_record.data").alias("data"),
        *([F.col(_PARSED)] if keep_parsed else []),
    )


def known_paths() -> set[str]:
    """Every object and leaf path of the fixed record schema."""
    paths = {"company_number"} | set(RECORD_OBJECTS)
    paths |= {leaf for _, leaf, _ in FLAT_LAYOUT} | {leaf for leaf, _ in VALIDATED_ONLY}
    return paths


def json_object_lines(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep the lines that are exactly one JSON object (any field types), with their VARIANT.

    Adds `_parsed`, the wrapping array whose first element is the object; `record_variant` extracts it.
    """
    return parse_json_once(df, value_col).where(_is_single_object(value_col))


def record_variant() -> Column:
    """The parsed object of a line kept by json_object_lines."""
    return F.try_variant_get(F.col(_PARSED), "$[0]", "variant")


def is_single_json_object(value_col: str = "value") -> Column:
    """Predicate over a frame produced by parse_json_once."""
    return _is_single_object(value_col)
