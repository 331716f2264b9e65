"""DataFrame utilities shared by the text operators."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    inline,
    octet_length,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopstats.functions.sql import qualified_name
from hoopstats.operators.joins import lookup_join

# Approximate amount of text a task processes at a time; intermediate arrays are about twenty times as large.
SLICE_BYTES = 4 << 20
MAX_BROADCAST_KEYS = 2_000_000


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(qualified_name(name))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is expanded by a generator so that it is evaluated once, however many downstream filters use its fields.
    """
    field_names = df.select(result).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), inline(array(result)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split an array of strings or 4-byte id lists into slices of about ``SLICE_BYTES``, keeping each value intact."""
    sizes = (
        pc.multiply(values.value_lengths(), 4)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(values)]))


def apply_in_slices(
    func: Callable[..., Mapping[str, object]], schema: str, *inputs: Column
) -> Column:
    """Apply ``func`` to Arrow slices of ``inputs``, sized by the first input, and return a struct with ``schema``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch.field(0)):
                result = func(*batch[batch_slice].flatten())
                yield pa.StructArray.from_arrays(list(result.values()), list(result))

    arguments = (argument.alias(f"_{index}") for index, argument in enumerate(inputs))
    return arrow_udf(process_batches, schema)(struct(*arguments))


def apply_per_group(
    step: Callable[..., pa.Table],
    schema: str | StructType,
    keys: Sequence[str],
    *dfs: DataFrame,
) -> DataFrame:
    """Group one or two DataFrames by ``keys`` and call ``step`` once per group, with one Arrow table per DataFrame.

    Each group is loaded fully into memory, so the grouping keys must bound its size.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    grouped, *others = (df.groupBy(*keys) for df in dfs)
    if others:
        return grouped.cogroup(*others).applyInArrow(
            lambda left, right: step(left, right).cast(arrow_schema), schema
        )
    return grouped.applyInArrow(lambda table: step(table).cast(arrow_schema), schema)


def total_bytes(df: DataFrame, text: str) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return df.agg(F.sum(octet_length(column(text)))).first()[0] or 0


def block_count(df: DataFrame, size: int, block_bytes: int) -> int:
    """Return the number of blocks for ``size`` bytes of text: one per ``block_bytes``, and at least one per core.

    A hot key that occurs in every block sends one entry per block to the same shard. To keep this skew within a
    shard's normal load, block size grows with the square root of corpus size beyond a few terabytes, reaching 20 MB
    at 100 TB.
    """
    target_blocks = min(size / block_bytes, math.sqrt(size) / 2)
    return max(
        math.ceil(target_blocks), df.sparkSession.sparkContext.defaultParallelism
    )


def filter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    how: Literal["left_semi", "left_anti"] = "left_semi",
) -> DataFrame:
    """Filter ``df`` with a null-safe semi join or anti join against ``keys`` on the integer column ``key``.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling the text; larger key sets use a shuffle join.
    """
    keys = keys.select(key)
    return lookup_join(
        df,
        broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys.distinct(),
        [key],
        how,
    )
