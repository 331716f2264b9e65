"""Audit and profiling reports for landed files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    from_json,
    lit,
    map_keys,
    struct,
    when,
)

from hoopstats.functions.labels import string_array_literal
from hoopstats.operators.joins import lookup_join, union_all
from hoopstats.runtime import checkpointed
from hoopstats.sources.conform import checked
from hoopstats.sources.feeds import ENTITY_KEY, Feed
from hoopstats.sources.landings import (
    VERSION,
    file_id,
    path_key,
    read_responses,
    record_count,
    unreadable_reason,
)
from hoopstats.sources.quarantine import invalid_records

Landings = Mapping[Feed, DataFrame]


def landed_keys(landings: Landings) -> DataFrame:
    """Return one row per path with its partition values and landing count, without reading file contents."""
    landings_df = union_all(
        df.select(lit(feed.name).alias("feed"), "path", "landed_at")
        for feed, df in landings.items()
    )
    return (
        landings_df.groupBy("feed", "path")
        .agg(
            count_distinct("landed_at").alias("landings"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .select(
            "feed",
            "path",
            path_key("season").alias("season"),
            path_key(ENTITY_KEY).alias("entity"),
            path_key("season_type").alias("season_type"),
            path_key("game_date").try_cast("date").alias("game_date"),
            path_key("game_id").alias("game_id"),
            "landings",
            "last_landed_at",
        )
    )


def audit_landed_files(landings: Landings) -> DataFrame:
    """Return one row per distinct landing with its ``status``, ``records`` count and ``is_current`` flag.

    The status is ``ok``, ``empty``, ``no_array`` (other JSON, such as an error message) or ``malformed``.
    """
    status = (
        when(col("records") > 0, "ok")
        .when(col("records") == 0, "empty")
        .otherwise(unreadable_reason())
    )
    files_df = union_all(
        df.withColumns(
            {
                "feed": lit(feed.name),
                "file_id": file_id(feed),
                "records": record_count(feed),
            }
        )
        for feed, df in landings.items()
    )
    audit_df = checkpointed(
        files_df.select(
            "feed", "file_id", *VERSION, status.alias("status"), "records"
        ).distinct()
    )
    readable_df = audit_df.filter("records IS NOT NULL")
    latest_versions_df = readable_df.groupBy("feed", "file_id").agg(
        F.max(struct(*VERSION)).alias("newest")
    )
    return lookup_join(audit_df, latest_versions_df, ["feed", "file_id"]).select(
        "feed",
        "path",
        "landed_at",
        "status",
        "records",
        struct(*VERSION).eqNullSafe(col("newest")).alias("is_current"),
    )


def find_invalid_records(landings: Landings) -> DataFrame:
    """Return quarantine rows for records in the current files that fail validation against their target table."""
    return union_all(
        invalid_records(checked(read_responses(df, feed), *feed.targets), feed)
        for feed, df in landings.items()
    )


def feed_field_profile(landings: Landings) -> DataFrame:
    """Profile the current files by table, season and field: present, null and absent counts, and a declared flag.

    Most records have the same fields, so they are aggregated by schema first and only the schemas are exploded.
    """
    schemas_df = checkpointed(
        union_all(_record_shapes(df, feed) for feed, df in landings.items())
    )
    field_counts_df = (
        schemas_df.withColumn("field", explode(array_distinct("present")))
        .groupBy(
            "target",
            "season",
            "field",
            expr("array_contains(declared, field) AS declared"),
        )
        .agg(
            F.sum("count").alias("present"),
            expr("sum(IF(array_contains(nulls, field), count, 0)) AS nulls"),
        )
    )
    totals_df = schemas_df.groupBy("target", "season").agg(
        F.sum("count").alias("records")
    )
    return lookup_join(field_counts_df, totals_df, ["target", "season"]).selectExpr(
        "target",
        "season",
        "field",
        "present",
        "nulls",
        "records - present AS absent",
        "declared",
    )


def _record_shapes(landings: DataFrame, feed: Feed) -> DataFrame:
    """Count records by their ``present`` and ``nulls`` field lists, and add the target's ``declared`` fields."""
    matches = {target: col("entity") == target.entity for target in feed.targets}
    table_name = coalesce(
        *(when(matches[target], target.table.name) for target in feed.targets)
    )
    declared = coalesce(
        *(
            when(matches[target], string_array_literal(target.declared_fields))
            for target in feed.targets
        )
    )
    return (
        read_responses(landings, feed)
        .withColumn("fields", from_json("record", "map<string, string>"))
        .groupBy(
            "entity",
            "season",
            map_keys("fields").alias("present"),
            expr(
                "map_keys(map_filter(fields, (name, value) -> value IS NULL)) AS nulls"
            ),
        )
        .count()
        .withColumns({"target": table_name, "declared": declared})
    )
