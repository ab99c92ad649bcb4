"""Row-local DataFrame transforms: select, filter, cast, SQL, flatten, conform.

Each function takes a DataFrame and returns a new one, so they chain with
``df.transform``. None of them shuffles.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from vellum.functions.columns import as_column, quote

Predicate = Callable[[Column], Column]
Converter = Callable[[Column], Column]


def select_fields(df: DataFrame, *names: str) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*[as_column(n) for n in names])


def filter_fields(df: DataFrame, predicates: Mapping[str, Predicate] | Sequence[tuple[str, Predicate]]) -> DataFrame:
    """Keep rows on which every per-field predicate holds; schema unchanged.

    ``predicates`` maps a field name to a function from that field's
    ``Column`` to a boolean ``Column``. A null predicate result drops the row
    (a filter treats null as false), and the conjunction is left as is so
    that Catalyst can push its parts into the scan.
    """
    items = list(predicates.items()) if isinstance(predicates, Mapping) else list(predicates)
    if not items:
        return df
    missing = [name for name, _ in items if name not in df.columns]
    if missing:
        raise ValueError(f"filter on unknown fields: {missing}")
    condition = None
    for name, predicate in items:
        term = predicate(as_column(name))
        condition = term if condition is None else condition & term
    return df.where(condition)


def cast_fields(df: DataFrame, schema: StructType, casts: Mapping[str, Converter] | None = None) -> DataFrame:
    """Convert the listed fields and label the result with ``schema``.

    Values land by position: the i-th input column becomes the i-th field of
    ``schema``. A converter is looked up by the *input* name and applied
    before the value is cast to the target type. Converters for names the
    input does not have are rejected rather than ignored, and the field
    counts must agree.
    """
    casts = dict(casts or {})
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"input has {len(df.columns)} fields, target schema {len(schema.fields)}")
    unknown = sorted(set(casts) - set(df.columns))
    if unknown:
        raise ValueError(f"casts for unknown fields: {unknown}")
    out = []
    for in_name, field in zip(df.columns, schema.fields):
        col = as_column(in_name)
        if in_name in casts:
            col = casts[in_name](col)
        out.append(col.cast(field.dataType).alias(field.name))
    return df.select(*out)


_SQL_LOCK = threading.Lock()


def sql_transform(df: DataFrame, query: str, input_name: str = "PCOLLECTION") -> DataFrame:
    """Run Spark SQL over ``df``, which the query refers to as ``input_name``.

    The name is a session-wide temporary view, so it is created, used and
    dropped under a lock. The returned DataFrame is analysed against the
    view before it is dropped and stays usable afterwards.
    """
    spark = df.sparkSession
    with _SQL_LOCK:
        df.createOrReplaceTempView(input_name)
        try:
            result = spark.sql(query)
            result.schema  # force analysis while the view exists
        finally:
            spark.catalog.dropTempView(input_name)
    return result


def _struct_fields(df: DataFrame, name: str) -> list[StructField]:
    if name not in df.columns:
        raise ValueError(f"no field {name!r} to flatten")
    dtype = df.schema[name].dataType
    if not isinstance(dtype, StructType):
        raise ValueError(f"field {name!r} is {dtype.simpleString()}, not a struct")
    return list(dtype.fields)


def flatten_key_value(
    df: DataFrame,
    type_overrides: Mapping[str, DataType | str] | None = None,
    key: str = "key",
    value: str = "value",
) -> DataFrame:
    """Lift the fields of the ``key`` struct, then of the ``value`` struct, to
    top-level columns. One level only: nested structs inside stay nested.

    ``type_overrides`` converts the named fields to a new type. Every output
    field is nullable. A null ``key`` or ``value`` struct fails the job, as
    does a field name found in both structs (compared without case).
    """
    overrides = dict(type_overrides or {})
    key_fields = _struct_fields(df, key)
    value_fields = _struct_fields(df, value)
    seen: dict[str, str] = {}
    for f in key_fields + value_fields:
        folded = f.name.lower()
        if folded in seen:
            raise ValueError(f"field name {f.name!r} occurs twice in {key}/{value}")
        seen[folded] = f.name
    unknown = sorted(set(overrides) - {f.name for f in key_fields + value_fields})
    if unknown:
        raise ValueError(f"type overrides for unknown fields: {unknown}")

    def guarded(struct_name: str) -> Column:
        message = F.lit(f"null {struct_name} struct")
        return F.coalesce(as_column(struct_name), F.raise_error(message))

    out = []
    out_fields = []
    for struct_name, fields in ((key, key_fields), (value, value_fields)):
        parent = guarded(struct_name)
        for f in fields:
            col = parent.getField(f.name)
            dtype = f.dataType
            if f.name in overrides:
                target = overrides[f.name]
                col = col.cast(target)
                dtype = _as_type(df, target)
            out.append(col.alias(f.name))
            out_fields.append(StructField(f.name, dtype, True))
    return df.select(*out).to(StructType(out_fields))


def _as_type(df: DataFrame, dtype: DataType | str) -> DataType:
    if isinstance(dtype, DataType):
        return dtype
    return df.sparkSession.range(0).select(F.lit(None).cast(dtype).alias("t")).schema["t"].dataType


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Label ``df`` with ``schema``: rename by position, then reconcile types
    and nullability with ``DataFrame.to``. The field counts must agree."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"input has {len(df.columns)} fields, schema {len(schema.fields)}")
    renamed = df.select(*[as_column(c).alias(f.name) for c, f in zip(df.columns, schema.fields)])
    return renamed.to(schema)


def quoted(names: Sequence[str]) -> list[str]:
    """Backtick-quote each name, for use in SQL text."""
    return [quote(n) for n in names]
