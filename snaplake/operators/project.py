"""Projection of nested controller records to the 27-column flat layout, and its default fills.

The input is any frame with `company_number` and a `data` struct shaped like the register's records
(the stored nested snapshot, or the typed records of snaplake.operators.typed). A missing or null
sub-object counts as all of its fields missing: field access on a null struct is already null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.dates import lenient_date
from snaplake.registry import EPOCH, FLAT_DATE_COLUMNS, FLAT_LAYOUT, FLAT_TEXT_COLUMNS, NO_DATA


def _field(path: str) -> Column:
    parts = path.split(".")
    c = F.col(parts[0])
    for p in parts[1:]:
        c = c.getField(p)
    return c


def flat_layout(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Map records to the flat layout with no defaults: missing values stay null.

    Dates are parsed leniently (bad text becomes null); integers are INT. `keep` names input columns
    carried after the 27 (lineage such as snapshot_date).
    """
    cols = []
    for name, path, kind in FLAT_LAYOUT:
        c = _field(path)
        if kind == "date":
            c = lenient_date(c)
        elif kind == "int":
            c = c.cast("int")
        elif kind == "boolean":
            c = c.cast("boolean")
        else:
            c = c.cast("string")
        cols.append(c.alias(name))
    return records.select(*cols, *[F.col(k) for k in (keep or [])])


def fill_missing_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null text becomes 'No data provided'; empty or blank text is kept as it is."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(NO_DATA)) for c in (columns or FLAT_TEXT_COLUMNS)})


def fill_missing_dates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null dates become 1970-01-01 (`fillna` takes no dates, so this is a coalesce)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(EPOCH)) for c in (columns or FLAT_DATE_COLUMNS)})


def fill_missing_scalars(df: DataFrame) -> DataFrame:
    """A null ceased flag becomes false and a null birth month or year becomes 0.

    The flag is never derived from a cessation date.
    """
    return df.withColumns(
        {
            "ceased": F.coalesce(F.col("ceased"), F.lit(False)),
            "birth_month": F.coalesce(F.col("birth_month"), F.lit(0)),
            "birth_year": F.coalesce(F.col("birth_year"), F.lit(0)),
        }
    )


def fill_defaults(flat: DataFrame) -> DataFrame:
    """Apply all three fills to a flat-layout frame, leaving company_number as it is."""
    return fill_missing_scalars(fill_missing_dates(fill_missing_strings(flat)))


def dates_valid_or_absent(records: DataFrame) -> Column:
    """True when each of the four flat-layout date texts is null or a real yyyy-M-d date."""
    ok = F.lit(True)
    for _, path, kind in FLAT_LAYOUT:
        if kind == "date":
            text = _field(path)
            ok = ok & (text.isNull() | lenient_date(text).isNotNull())
    return ok


def project_record(records: DataFrame, keep: list[str] | None = None, validated: bool = False) -> DataFrame:
    """The 27 flat columns with every missing value filled by its default.

    Records whose `data` is null, or whose date texts are not valid dates, are left out: the typed
    reader would reject them. `validated` says the records are accepted lines of the typed reader,
    whose dates are already known to be valid. Text is neither trimmed nor re-cased.
    """
    ok = F.col("data").isNotNull()
    if not validated:
        ok = ok & dates_valid_or_absent(records)
    return fill_defaults(flat_layout(records.where(ok), keep))
