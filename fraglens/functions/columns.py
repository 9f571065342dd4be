"""Column helpers: names, lenient casts, text cells, paths and NULL-aware tests.

Everything here returns a ``Column`` or rewrites names while the plan is built;
nothing runs Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CAMEL_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")
_NON_WORD = re.compile(r"[^0-9a-zA-Z]+")


def snake_case(name: str) -> str:
    """``roundTimeMillis`` -> ``round_time_millis``, ``team1Id`` -> ``team1_id``."""
    spaced = _CAMEL_BOUNDARY.sub("_", name)
    return _NON_WORD.sub("_", spaced).strip("_").lower()


def clean_names(names: Iterable[str]) -> list[str]:
    """Snake-case a list of names; a clash gets ``_2``, ``_3`` in order of appearance."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        base = snake_case(name) or "x"
        count = seen.get(base, 0) + 1
        seen[base] = count
        out.append(base if count == 1 else f"{base}_{count}")
    return out


def snake_case_type(dtype: T.DataType) -> T.DataType:
    """The same type with every nested struct field name snake-cased."""
    if isinstance(dtype, T.StructType):
        names = clean_names(f.name for f in dtype.fields)
        return T.StructType([
            T.StructField(n, snake_case_type(f.dataType), f.nullable)
            for n, f in zip(names, dtype.fields)
        ])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(snake_case_type(dtype.elementType), dtype.containsNull)
    if isinstance(dtype, T.MapType):
        return T.MapType(dtype.keyType, snake_case_type(dtype.valueType), dtype.valueContainsNull)
    return dtype


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Snake-case every column name and every nested field name, once.

    Nested fields are renamed with a cast to the renamed type, which Spark
    applies by position, so no data moves.
    """
    names = clean_names(df.columns)
    cols = []
    for new, field in zip(names, df.schema.fields):
        renamed = snake_case_type(field.dataType)
        col = F.col(f"`{field.name}`")
        if renamed != field.dataType:
            col = col.cast(renamed)
        cols.append(col.alias(new))
    return df.select(*cols)


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Names of the columns matching a regex anywhere, ignoring case."""
    rx = re.compile(pattern, re.IGNORECASE)
    return [c for c in df.columns if rx.search(c)]


# ---------------------------------------------------------------- casts

def lenient_long(col: Column | str) -> Column:
    """Integer value of a text or number, NULL when it is not one.

    Accepts surrounding blanks and a fractional part, which is truncated
    toward zero (``"12.0"`` -> 12, ``"3.7"`` -> 3, ``"x"`` -> NULL).
    """
    c = F.col(col) if isinstance(col, str) else col
    as_text = c.cast("string")
    return F.coalesce(
        as_text.try_cast("bigint"),
        as_text.try_cast("decimal(38,9)").try_cast("bigint"),
    )


def lenient_int(col: Column | str) -> Column:
    """As :func:`lenient_long`, narrowed to a 32-bit integer (NULL if it overflows)."""
    return lenient_long(col).try_cast("int")


def lenient_double(col: Column | str) -> Column:
    """Double value of a text or number, NULL when it is not one."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string").try_cast("double")


# ---------------------------------------------------------------- text cells

NA_TEXT = "NA"


def clean_cell(col: Column | str) -> Column:
    """A CSV cell trimmed of blanks, with empty text and ``NA`` as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when((t == F.lit("")) | (t == F.lit(NA_TEXT)), F.lit(None).cast("string")).otherwise(t)


def bad_integer_cell(col: Column | str, dtype: str = "bigint") -> Column:
    """True when a cell that is not missing holds no integer of type ``dtype``; an ending ``.0`` is allowed.

    Kept short on purpose: a line is tested in many cells at once, and the JVM
    leaves a generated method of more than 8,000 bytes uncompiled.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    unfit = ~text.rlike(r"^[+-]?[0-9]+([.]0*)?$") | lenient_long(text).try_cast(dtype).isNull()
    return F.coalesce(~text.isin("", NA_TEXT) & unfit, F.lit(False))


# ---------------------------------------------------------------- paths

def path_segment(path: Column | str, index: int) -> Column:
    """One ``/``-separated segment of a path, counting from the end when negative."""
    p = F.col(path) if isinstance(path, str) else path
    return F.try_element_at(F.split(p, "/"), F.lit(index))


def parent_dir(path: Column | str) -> Column:
    """Name of the directory that holds a file (``data/12/kill.csv`` -> ``12``)."""
    return path_segment(path, -2)


def file_name(path: Column | str) -> Column:
    """Last segment of a path."""
    return path_segment(path, -1)


def id_text(col: Column | str) -> Column:
    """Decimal text of an integer id, for comparing ids with directory names."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


# ---------------------------------------------------------------- predicates

def lacks_text(col: Column | str, text: str, *, missing: bool) -> Column:
    """True when a string does not contain ``text``; ``missing`` is the answer for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(~c.contains(F.lit(text)), F.lit(missing))


def in_set(col: Column | str, values: Iterable) -> Column:
    """Membership that is never NULL: a NULL value matches a NULL element."""
    c = F.col(col) if isinstance(col, str) else col
    vals = list(values)
    present = [v for v in vals if v is not None]
    test = c.isin(present) if present else F.lit(False)
    if any(v is None for v in vals):
        test = test | c.isNull()
    return F.coalesce(test, F.lit(False))
