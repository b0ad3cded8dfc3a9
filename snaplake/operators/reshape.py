"""Reshaping nested frames: flatten structs, explode lists, cast by name.

These are the long table's steps. Each is one `select` (or one generator per list column) built
from the frame's schema on the driver; the data itself never leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.functions.casts import lenient_int
from snaplake.functions.dates import lenient_date


class DuplicateLeafError(ValueError):
    """Two leaves would get the same flat column name (names compare without regard to case)."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _leaves(field_type: T.DataType, path: list[str], col: Column) -> list[tuple[list[str], Column]]:
    if isinstance(field_type, T.StructType):
        out: list[tuple[list[str], Column]] = []
        for f in field_type.fields:
            out.extend(_leaves(f.dataType, path + [f.name], col.getField(f.name)))
        return out
    return [(path, col)]


def flatten_structs(df: DataFrame, prefix_paths: bool = False, separator: str = "_") -> DataFrame:
    """Replace every struct column, in place and to any depth, by its leaves.

    Leaves keep their bare names (data.links.self becomes `self`), in declared order at the
    struct's position; lists are not looked into. A null struct gives null leaves, and the row
    count is unchanged. When two leaves would share a name (compared the way the session resolves
    names: without regard to case unless spark.sql.caseSensitive is on) a DuplicateLeafError names
    both paths, unless `prefix_paths` joins each leaf's path with `separator`. A name containing a
    dot is kept as it is.
    """
    exact = str(df.sparkSession.conf.get("spark.sql.caseSensitive", "false")).lower() == "true"
    cols: list[Column] = []
    seen: dict[str, str] = {}
    for f in df.schema.fields:
        for path, c in _leaves(f.dataType, [f.name], F.col(_quote(f.name))):
            name = separator.join(path) if prefix_paths else path[-1]
            key = name if exact else name.lower()
            dotted = ".".join(path)
            if key in seen:
                raise DuplicateLeafError(f"leaves {seen[key]!r} and {dotted!r} both flatten to {name!r}")
            seen[key] = dotted
            cols.append(c.alias(name))
    return df.select(*cols)


def order_fields(schema: T.StructType, layout: dict[str, list[str]], path: str = "") -> T.StructType:
    """Reorder struct fields by a documented layout, keyed by each object's dotted path.

    Within an object listed in `layout`, the listed names come first in that order and any others
    follow in their existing order; objects not listed keep their order. Only the schema changes,
    so this is free to apply to an inferred schema before parsing.
    """
    fields = []
    for f in schema.fields:
        sub = f"{path}.{f.name}" if path else f.name
        dtype = order_fields(f.dataType, layout, sub) if isinstance(f.dataType, T.StructType) else f.dataType
        fields.append(T.StructField(f.name, dtype, f.nullable, f.metadata))
    wanted = layout.get(path)
    if wanted:
        rank = {n: i for i, n in enumerate(wanted)}
        fields.sort(key=lambda f: (0, rank[f.name]) if f.name in rank else (1, 0))
    return T.StructType(fields)


def explode_lists(df: DataFrame) -> DataFrame:
    """Explode every top-level array column in turn, keeping a null row for a null or empty list.

    Several lists give the cross product of their elements; repeated and null elements are kept.
    A list of lists loses one level only. Other columns are copied.
    """
    out = df
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            q = _quote(f.name)
            out = out.select(*[F.explode_outer(q).alias(c) if c == f.name else F.col(_quote(c)) for c in out.columns])
    return out


def normalize_nested(df: DataFrame, prefix_paths: bool = False) -> DataFrame:
    """flatten_structs, then explode_lists: the long layout (a list of structs ends as a struct)."""
    return explode_lists(flatten_structs(df, prefix_paths=prefix_paths))


def cast_types(df: DataFrame, int_casts: dict[str, str], date_columns: list[str]) -> DataFrame:
    """Cast columns by name: lenient integer casts and lenient yyyy-M-d dates.

    Names absent from the frame are skipped; column order and row count are unchanged; a frame
    holding none of the names is returned as it is.
    """
    present = set(df.columns)
    changes: dict[str, Column] = {}
    for name, type_name in int_casts.items():
        if name in present:
            changes[name] = lenient_int(F.col(_quote(name)), type_name)
    for name in date_columns:
        if name in present:
            changes[name] = lenient_date(F.col(_quote(name)).cast("string"))
    if not changes:
        return df
    return df.select(*[changes[c].alias(c) if c in changes else F.col(_quote(c)) for c in df.columns])
