"""Sparse ridge regression for many groups at once, using the preconditioned conjugate gradient method.

Each group's unknowns and equations are hash-partitioned into *bands*. The terms in one unknown band and one equation
band form a matrix *tile*, which is packed into a single row and never reshuffled. Vectors are stored as one array per
band, so each iteration joins and shuffles a few rows per tile rather than per term. Iterations follow Chronopoulos
and Gear (1989), so each needs only one reduction and one checkpoint.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from hoopstats.operators.joins import lookup_join
from hoopstats.runtime import cached, checkpointed, register_pickle_by_value

register_pickle_by_value(__name__)

_BAND = ["group", "unknown_band"]
_TILE = [*_BAND, "equation_band"]
_PACKED_DDL = "unknown_places binary, unknown_count long, equation_places binary, equation_count long, weights binary"
_PRECONDITIONED_RESIDUAL_SQL = "zip_with(residual, diagonal, (r, d) -> r / d)"


def ridge_by_group(
    terms: DataFrame, penalty: float, tolerance: float, task_terms: int = 1_000_000
) -> DataFrame:
    """Fit a ridge regression per group, minimising squared error plus ``penalty`` times the sum of squared unknowns.

    Args:
        terms: One row per equation term: ``group, equation, unknown, weight`` and the equation's ``target``.
            Scanned four times, so it should be materialised first.
        penalty: L2 regularisation strength. Must be positive. It is a lower bound on the system's eigenvalues, so
            the residual gives an error bound.
        tolerance: Maximum distance between a group's computed solution and the exact solution.
        task_terms: Approximate number of terms per task. Larger groups are split into multiple tiles.

    Returns:
        ``group, unknown, value``.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be positive")
    group_sizes = checkpointed(terms.groupBy("group").count())
    n_partitions = math.ceil(
        (group_sizes.agg(F.sum("count")).first()[0] or 1) / task_terms
    )
    terms = _with_bands(terms, group_sizes, task_terms)
    diagonal = F.expr("sum(weight * weight)") + penalty
    residual = F.expr("sum(weight * target)")
    unknowns = _aggregate_by_band(
        terms, "unknown", diagonal=diagonal, residual=residual
    )
    tiled_matrix = _build_tiles(
        terms, unknowns, _aggregate_by_band(terms, "equation")
    ).repartition(n_partitions, *_TILE)

    zeros = array_repeat(lit(0.0), array_size("diagonal"))
    state = unknowns.drop("unknown").withColumns(
        dict.fromkeys(("value", "direction", "effect"), zeros)
        | {"last_energy": lit(0.0), "step": lit(0.0), "unsolved": lit(True)}
    )
    with cached(tiled_matrix) as tiles:
        # Spark only uses a cached table's partitioning once the cache has been materialised.
        tiles.count()
        while True:
            preconditioned = state.filter("unsolved").withColumn(
                "entries", F.expr(_PRECONDITIONED_RESIDUAL_SQL)
            )
            gram_product = _product(
                tiles,
                _product(tiles, preconditioned, "unknown", "equation"),
                "equation",
                "unknown",
            )
            observation = Observation()
            state = checkpointed(
                state.join(
                    gram_product.drop("bands").hint("shuffle_hash"), _BAND, "left"
                )
                .withColumns(
                    {"entries": coalesce("entries", zeros), "penalty": lit(penalty)}
                )
                .withColumn(
                    "image",
                    F.expr(
                        _add_scaled_sql(
                            "entries", "penalty", _PRECONDITIONED_RESIDUAL_SQL
                        )
                    ),
                )
                .drop("entries", "penalty")
                .observe(observation, count_if("unsolved").alias("unsolved"))
            )
            if not observation.get["unsolved"]:
                solution = state.select(*_BAND, "value").join(unknowns, _BAND)
                return solution.select("group", inline(arrays_zip("unknown", "value")))
            state = _stepped(state, (penalty * tolerance) ** 2)


def _with_bands(terms: DataFrame, group_sizes: DataFrame, task_terms: int) -> DataFrame:
    """Add the group's number of ``bands`` per dimension and each term's ``unknown_band`` and ``equation_band``."""
    band_counts = group_sizes.select(
        "group", ceil(sqrt(col("count") / task_terms)).alias("bands")
    )
    return lookup_join(terms, band_counts, ["group"]).withColumns(
        {
            f"{key}_band": pmod(xxhash64(lit(key), key), col("bands"))
            for key in ("unknown", "equation")
        }
    )


def _aggregate_by_band(terms: DataFrame, key: str, **sums: Column) -> DataFrame:
    """Return one checkpointed row per band, with an array of its keys and a parallel array for each of ``sums``."""
    band_cols = ["group", f"{key}_band"]
    aggs = (expr.alias(name) for name, expr in sums.items())
    return checkpointed(
        terms.groupBy(*band_cols, key)
        .agg(F.max("bands").alias("bands"), *aggs)
        .groupBy(*band_cols, "bands")
        .agg(collect_list(struct(key, *sums)).alias("members"))
        .select(
            *band_cols,
            "bands",
            *(col("members")[name].alias(name) for name in (key, *sums)),
        )
    )


def _build_tiles(
    terms: DataFrame, unknowns: DataFrame, equations: DataFrame
) -> DataFrame:
    """Pack each non-empty tile into one row: its term weights, their indices in both bands, and the band lengths."""
    keys = unknowns.select(*_BAND, "unknown").join(equations.drop("bands"), "group")
    cogrouped = (
        terms.select(*_TILE, "unknown", "equation", "weight")
        .groupBy(*_TILE)
        .cogroup(keys.groupBy(*_TILE))
    )
    return cogrouped.applyInArrow(
        _pack_tile, f"{keys.select(*_TILE).schema.toDDL()}, {_PACKED_DDL}"
    )


def _pack_tile(terms: pa.Table, keys: pa.Table) -> pa.Table:
    tile = {name: keys[name] for name in _TILE}
    for key in ("unknown", "equation"):
        band_keys = keys[key][0].values
        tile[f"{key}_places"] = [
            np.asarray(pc.index_in(terms[key], band_keys), np.int32).tobytes()
        ]
        tile[f"{key}_count"] = [len(band_keys)]
    return pa.table(
        tile | {"weights": [np.asarray(terms["weight"], np.float64).tobytes()]}
    )[: len(terms)]


def _product(
    tiles: DataFrame, vector: DataFrame, key: str, result_key: str
) -> DataFrame:
    """Multiply the tiled matrix by a vector that has ``entries`` and ``bands`` for each band of ``key``."""
    result_band = f"{result_key}_band"
    exploded_bands = F.expr(f"explode(sequence(0, bands - 1)) AS {result_band}")
    replicated_vector = vector.select(
        "group", f"{key}_band", "bands", "entries", exploded_bands
    )
    udf_args = (
        "weights",
        "entries",
        f"{key}_places",
        f"{result_key}_places",
        f"{result_key}_count",
    )
    total = "aggregate(slice(parts, 2, size(parts)), parts[0], (total, part) -> zip_with(total, part, (a, b) -> a + b))"
    return (
        tiles.join(replicated_vector.hint("shuffle_hash"), _TILE)
        .withColumn("part", arrow_udf(_tile_products, "array<double>")(*udf_args))
        .groupBy("group", result_band)
        .agg(collect_list("part").alias("parts"), F.max("bands").alias("bands"))
        .select("group", result_band, "bands", F.expr(total).alias("entries"))
    )


def _tile_products(
    weights: pa.Array,
    entries: pa.Array,
    sources: pa.Array,
    targets: pa.Array,
    lengths: pa.Array,
) -> pa.Array:
    def multiply_tile(data, vec, src_idx, dst_idx, length) -> np.ndarray:
        terms = (
            np.frombuffer(data.as_buffer())
            * vec.values.to_numpy()[np.frombuffer(src_idx.as_buffer(), np.int32)]
        )
        return np.bincount(
            np.frombuffer(dst_idx.as_buffer(), np.int32), terms, length.as_py()
        )

    return pa.array(
        list(map(multiply_tile, weights, entries, sources, targets, lengths)),
        pa.list_(pa.float64()),
    )


def _add_scaled_sql(start: str, scale: str, direction: str) -> str:
    """Build SQL for the element-wise array expression ``start + scale * direction``."""
    return f"zip_with({start}, {direction}, (a, b) -> a + {scale} * b)"


def _dot(left: str, right: str) -> Column:
    """Return the dot product of two vectors, summed over their bands."""
    return F.expr(
        f"sum(aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, part) -> total + part))"
    )


def _stepped(state: DataFrame, max_sq_residual: float) -> DataFrame:
    """Apply one conjugate gradient step to each unconverged group.

    ``effect``, the system matrix times the search direction, is derived from ``image`` and updates the residual.
    """
    dot_products = state.groupBy("group").agg(
        (_dot("residual", "residual") > max_sq_residual).alias("unsolved"),
        _dot("residual", _PRECONDITIONED_RESIDUAL_SQL).alias("energy"),
        _dot("image", _PRECONDITIONED_RESIDUAL_SQL).alias("curvature"),
    )
    passthrough_cols = ["`group`", "unknown_band", "bands", "diagonal", "unsolved"]
    return (
        lookup_join(state.drop("unsolved"), dot_products, ["group"])
        .withColumn("carry", F.expr("IF(step = 0, 0, energy / last_energy)"))
        .selectExpr(
            *passthrough_cols,
            "value",
            "residual",
            "energy",
            f"{_add_scaled_sql(_PRECONDITIONED_RESIDUAL_SQL, 'carry', 'direction')} AS direction",
            f"{_add_scaled_sql('image', 'carry', 'effect')} AS effect",
            "IF(unsolved, energy / (curvature - IF(step = 0, 0, carry * energy / step)), 0) AS step",
        )
        .selectExpr(
            *passthrough_cols,
            f"{_add_scaled_sql('value', 'step', 'direction')} AS value",
            f"{_add_scaled_sql('residual', '-step', 'effect')} AS residual",
            "energy AS last_energy",
            "direction",
            "effect",
            "step",
        )
    )
