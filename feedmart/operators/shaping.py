"""Column-shaping operators: flatten, rename, keep, drop, lower-case, align, union.

All are projections, so they add no shuffle and Catalyst prunes unused columns
all the way down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _leaves(column: Column, dtype: T.DataType, path: list[str]) -> Iterable[tuple[str, Column, list[str]]]:
    if isinstance(dtype, T.StructType):
        for field in dtype.fields:
            yield from _leaves(column.getField(field.name), field.dataType, path + [field.name])
    else:
        yield "", column, path


def flatten_json(df: DataFrame, sep: str = "_") -> DataFrame:
    """One column per struct leaf, named by its path joined with ``sep``.

    Top-level fields keep their names, arrays stay whole and a null struct gives
    null in all its leaves.  Two paths that would give the same name are rejected.
    """
    columns: list[Column] = []
    names: list[str] = []
    for field in df.schema.fields:
        for _, column, path in _leaves(F.col(_quoted(field.name)), field.dataType, [field.name]):
            name = sep.join(path)
            names.append(name)
            columns.append(column.alias(name))
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"flattening gives repeated column names: {repeated}")
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping``; names absent from ``df`` are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def keep_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep only the listed columns that exist, in the input's column order."""
    wanted = set(names)
    return df.select(*[_quoted(c) for c in df.columns if c in wanted])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the listed columns, ignoring absent ones; the others keep their order."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; names that would collide are rejected."""
    lowered = [c.lower() for c in df.columns]
    repeated = sorted({n for n in lowered if lowered.count(n) > 1})
    if repeated:
        raise ValueError(f"lower-casing gives repeated column names: {repeated}")
    return df.select(*[F.col(_quoted(c)).alias(low) for c, low in zip(df.columns, lowered)])


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit ``df`` to ``schema``: its column order and types, missing columns null, extras dropped.

    Casting follows Spark's rules (in ANSI mode an integer that does not fit raises);
    a struct column where the schema wants text is not converted but set to null,
    the way an object in place of a scalar cannot fill a flat column.
    """
    present = {c: f for c, f in zip(df.columns, df.schema.fields)}
    columns = []
    for field in schema.fields:
        source = present.get(field.name)
        if source is None or (
            isinstance(source.dataType, (T.StructType, T.ArrayType, T.MapType))
            and not isinstance(field.dataType, type(source.dataType))
        ):
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            columns.append(F.col(_quoted(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*columns)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; missing fields become null."""
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def map_columns(df: DataFrame, names: Iterable[str], expression) -> DataFrame:
    """Replace each listed column that exists by ``expression(column, name)``."""
    present = [n for n in names if n in df.columns]
    if not present:
        return df
    return df.withColumns({n: expression(F.col(_quoted(n)), n) for n in present})
