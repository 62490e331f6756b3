"""User functions: row expansion, row replacement and combiners in Python.

These run user Python code, so they use Arrow-batched execution
(``arrow_udf`` and ``mapInArrow``; ``applyInPandasWithState`` for running
combiners on streams) rather than row-at-a-time UDFs. Where a built-in expression can say the same thing,
prefer it; these exist for logic only Python can express.

Combiners are evaluated in two phases like a built-in aggregate: each input
partition first folds its rows into one partial value per key (map side),
and only those partials are shuffled and merged per key. A key holding a
large share of the rows therefore sends one partial per partition, never all
its rows, to the merging task.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Name of the per-worker registry that keeps the results of setup steps.
_WORKER_REGISTRY = "streamtally_worker_contexts"


# ------------------------------------------------------------------ flat map

def flat_map_append(df: DataFrame, fn: Callable[..., Iterable[Any]],
                    input_cols: Sequence[str], output: T.StructField) -> DataFrame:
    """Append each value ``fn(*inputs)`` emits to its input row.

    ``fn`` gets the values of ``input_cols`` and returns zero or more values of
    ``output``'s type. One output row per emitted value; a row for which
    ``fn`` emits nothing is dropped.
    """
    import pyarrow as pa

    names = list(input_cols)
    value_type = pa.list_(_arrow_type(output.dataType))

    def emit(inputs):
        rows = inputs.to_pylist()
        return pa.array([list(fn(*[r[n] for n in names])) for r in rows], type=value_type)

    # Real classes, not strings, so that Spark can read the UDF's shape.
    emit.__annotations__ = {"inputs": pa.Array, "return": pa.Array}
    emit_udf = F.arrow_udf(emit, T.ArrayType(output.dataType))
    inputs = F.struct(*[F.col(c) for c in input_cols])
    return df.select("*", F.explode(emit_udf(inputs)).alias(output.name))


def flat_map_fields(df: DataFrame, fn: Callable[..., Iterable[tuple]],
                    input_cols: Sequence[str], output: T.StructType) -> DataFrame:
    """Append the fields of each row that ``fn(*inputs)`` emits to its input row.

    ``output`` declares the names and types of the appended fields, and ``fn``
    yields tuples in that order: the table function of a lateral join. A row
    for which it emits nothing is dropped. Works on tables and streams.
    """
    class Emit:
        def eval(self, *inputs):
            yield from fn(*inputs)

    table_function = F.udtf(Emit, returnType=output, useArrow=True)
    return df.lateralJoin(table_function(*[F.col(c).outer() for c in input_cols]))


def flat_map_replace(df: DataFrame, fn: Callable[[dict, Any], Iterable[tuple]],
                     schema: T.StructType, setup: Callable[[], Any] | None = None,
                     input_cols: Sequence[str] | None = None) -> DataFrame:
    """Replace each row by the rows ``fn(row, context)`` emits, in ``schema``.

    ``setup()`` runs once per Python worker and its result is passed to
    every call as ``context`` (for example a loaded model or word list).
    ``fn`` sees the row as a dict of ``input_cols`` (all columns by default)
    and yields tuples in the order of ``schema``.
    """
    import uuid

    import pyarrow as pa

    names = [f.name for f in schema.fields]
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    token = uuid.uuid4().hex

    def run(batches):
        # A registry kept in the worker's module table lives as long as the
        # Python worker process, so it survives across the tasks it runs.
        import sys
        import types

        registry = sys.modules.setdefault(_WORKER_REGISTRY, types.ModuleType(_WORKER_REGISTRY))
        contexts = registry.__dict__.setdefault("contexts", {})
        if token not in contexts:
            contexts[token] = setup() if setup else None
        context = contexts[token]
        for batch in batches:
            out = [row for r in batch.to_pylist() for row in fn(r, context)]
            columns = list(zip(*out)) if out else [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(col), type=arrow_schema.field(i).type)
                 for i, col in enumerate(columns)], schema=arrow_schema)

    source = df.select(*input_cols) if input_cols else df
    return source.mapInArrow(run, schema)


def _arrow_type(dtype: T.DataType):
    import pyarrow as pa

    mapping = {
        T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
        T.DoubleType: pa.float64(), T.BooleanType: pa.bool_(), T.BinaryType: pa.binary(),
        T.TimestampType: pa.timestamp("us", tz="UTC"),
    }
    for spark_type, arrow_type in mapping.items():
        if isinstance(dtype, spark_type):
            return arrow_type
    raise TypeError(f"unsupported output type {dtype}")


# ---------------------------------------------------------------- combiners

@dataclass(frozen=True)
class Combiner:
    """A user aggregate: ``init(row)``, ``combine(a, b)``, ``zero()``.

    ``combine`` must be associative and commutative, because partials are
    merged in no particular order. ``finish`` turns the final value into the
    tuple of result columns (by default a one-column tuple of the value).
    """

    init: Callable[[dict], Any]
    combine: Callable[[Any, Any], Any]
    zero: Callable[[], Any]
    finish: Callable[[Any], tuple] = lambda value: (value,)


_PARTIAL = "_partial"

# Keys that a task holds while it folds its rows.
MAX_KEYS = 100_000


def _partial_schema(df: DataFrame, keys: Sequence[str]) -> T.StructType:
    fields = [df.schema[k] for k in keys]
    return T.StructType([*fields, T.StructField(_PARTIAL, T.BinaryType(), False)])


def _fold_partitions(keys: Sequence[str], combiner: Combiner, schema: T.StructType, max_keys: int):
    """mapInArrow function: pickled partials, one per key until ``max_keys`` keys are held."""
    def fold(batches):
        held: dict = {}
        for batch in batches:
            for row in batch.to_pylist():
                key = tuple(row[k] for k in keys)
                value = combiner.init(row)
                held[key] = combiner.combine(held[key] if key in held else combiner.zero(), value)
                if len(held) >= max_keys:
                    yield _arrow_rows([(*k, pickle.dumps(v)) for k, v in held.items()], schema)
                    held = {}
        yield _arrow_rows([(*k, pickle.dumps(v)) for k, v in held.items()], schema)

    return fold


def _arrow_rows(rows: list[tuple], schema: T.StructType):
    """A record batch of ``rows`` with the columns of ``schema``."""
    import pyarrow as pa

    columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(column), type=_arrow_type(field.dataType)) for column, field in zip(columns, schema.fields)], names=schema.names)


def partial_combine(df: DataFrame, keys: Sequence[str], combiner: Combiner, max_keys: int = MAX_KEYS) -> DataFrame:
    """Fold each partition to pickled partials, usually one per key (works on streams).

    At most ``max_keys`` keys are held at a time. When there are more, what is
    held is sent on, and a key that comes up again starts another partial.
    """
    schema = _partial_schema(df, keys)
    return df.mapInArrow(_fold_partitions(keys, combiner, schema, max_keys), schema)


def combine_by_key(df: DataFrame, keys: Sequence[str], combiner: Combiner,
                   result: T.StructType, max_keys: int = MAX_KEYS) -> DataFrame:
    """Aggregate ``df`` per key with ``combiner``; null keys form their own group.

    Returns the key columns followed by the ``result`` columns. Partials are
    shuffled and sorted by key, so the merging task holds one key at a time
    however many there are, and Spark spills the sort where it must.
    """
    schema = T.StructType([*[df.schema[k] for k in keys], *result.fields])

    def merge(batches):
        current, total = None, None
        for batch in batches:
            done = []
            columns = [batch.column(k).to_pylist() for k in keys]
            for *key, blob in zip(*columns, batch.column(_PARTIAL)):
                value = pickle.loads(blob.as_py())
                if current is not None and _same_key(current, key):
                    total = combiner.combine(total, value)
                    continue
                if current is not None:
                    done.append((*current, *combiner.finish(total)))
                current, total = key, value
            yield _arrow_rows(done, schema)
        if current is not None:
            yield _arrow_rows([(*current, *combiner.finish(total))], schema)

    partials = partial_combine(df, keys, combiner, max_keys)
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, schema)


def _same_key(a: Sequence[Any], b: Sequence[Any]) -> bool:
    """Equality of keys as Spark groups them: NaN equals NaN."""
    return all(x == y or (x != x and y != y) for x, y in zip(a, b))
