"""Incrementally stage the valid records of a feed's current files as JSON Lines.

A *manifest* tracks every processed landing, so each run parses only new ones. A run writes its valid and
quarantined records to its own ``run=N`` partitions, which become visible only once its manifest entries are
committed. Records of a file superseded by a later run remain in storage but are no longer read.
"""

from __future__ import annotations

import operator
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
)

from hoopstats.operators.joins import lookup_join, union_all
from hoopstats.operators.ranking import greatest_per_key
from hoopstats.runtime import cached, run_in_parallel
from hoopstats.sources import storage
from hoopstats.sources.batch_log import BatchLog
from hoopstats.sources.conform import checked, is_valid, typed_columns
from hoopstats.sources.feeds import Feed, Target
from hoopstats.sources.json_lines import (
    read_jsonl,
    season_folder,
    season_scope,
    write_jsonl,
)
from hoopstats.sources.landings import (
    VERSION,
    file_id,
    file_records,
    record_count,
    unreadable_reason,
)
from hoopstats.sources.quarantine import QUARANTINE_DDL, invalid_records, rejected_files
from hoopstats.sources.sifting import fast_path_records, fallback_files, split_files
from hoopstats.sources.warehouse import Warehouse

_LANDING = ["file_id", *VERSION]
# An entry with a null entity represents a landing. The others hold a staged file's record counts per entity and date.
_MANIFEST_DDL = (
    "file_id string, landed_at timestamp, path string, readable boolean, "
    "entity string, game_date date, records bigint, invalid bigint"
)


class Staging:
    """The staged records, quarantine and manifest of one feed in a warehouse."""

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self.feed = feed
        self._spark = warehouse.spark
        self._records = warehouse.folder("staging", feed.folder, "records")
        self._quarantine = warehouse.folder("quarantine", feed.folder)
        self._manifest = BatchLog(
            self._spark,
            warehouse.folder("staging", feed.folder, "manifest"),
            _MANIFEST_DDL,
        )

    def last_run(self) -> int:
        """Return the number of the last committed run. Runs are numbered from 1."""
        return self._manifest.last_batch()

    def update(self, landings: DataFrame) -> None:
        """Process new landings: stage those that become current and quarantine invalid data.

        If there are no new landings, no file body is read and nothing is written.
        """
        run_id = self.last_run() + 1
        processed_df = self.handled()
        new_df = landings.join(processed_df, list(VERSION), "left_anti")
        if run_id > 1:
            if (
                min_landed_at := new_df.agg(F.min(unix_micros("landed_at"))).first()[0]
            ) is None:
                return
            # Unlike the join, this filter is pushed down to the scan, so the bodies of older landings are not shuffled.
            landings, new_df = (
                df.filter(f"landed_at >= timestamp_micros({min_landed_at})")
                for df in (landings, new_df)
            )

        new_df = new_df.withColumns(
            {
                "file_id": file_id(self.feed),
                "readable": record_count(self.feed).isNotNull(),
            }
        )
        with cached(
            new_df.selectExpr(
                *processed_df.columns, "IF(readable, NULL, body) AS body"
            ).distinct()
        ) as validated_df:
            previous_df = lookup_join(
                processed_df, validated_df, ["file_id"], "left_semi"
            )
            versions = union_all(
                [
                    previous_df,
                    validated_df.selectExpr(*processed_df.columns, "true AS is_new"),
                ]
            ).filter("readable")
            latest_df = greatest_per_key(versions, ["file_id"], VERSION).filter(
                "is_new"
            )
            # Deduplicate and join on the same key so that the file bodies are shuffled only once.
            version = struct(*VERSION).alias("version")
            deduped_df = greatest_per_key(
                landings.select(version, *VERSION, "body"), ["version"], VERSION
            )
            self._stage(
                deduped_df.join(latest_df.select(version, "file_id"), "version"),
                validated_df,
                run_id,
            )

    def handled(self) -> DataFrame:
        """Return one row per processed landing: ``file_id, landed_at, path, readable``."""
        return (
            self._manifest.read().filter("entity IS NULL").select(*_LANDING, "readable")
        )

    def current(
        self, among: DataFrame | None = None, after_run: int | None = None
    ) -> DataFrame:
        """Return the current files' manifest entries, optionally limited to the ``file_id`` values in ``among``.

        Each file has one entry with a null ``entity``. Its other entries hold the valid (``records``) and ``invalid``
        counts per entity and, if the records have one, per ``game_date``. ``run`` is the run that staged the file.
        """
        entries = (
            self._manifest.read().withColumnRenamed("batch", "run").filter("readable")
        )
        if among is not None:
            entries = lookup_join(
                entries, among.select("file_id"), ["file_id"], "left_semi"
            )
        if after_run is not None:
            entries = entries.filter(col("run") <= after_run)
        version_rank = F.expr(
            "rank() OVER (PARTITION BY file_id ORDER BY landed_at DESC, path DESC)"
        )
        return (
            entries.withColumn("age", version_rank)
            .filter("age = 1")
            .drop("age", "readable")
        )

    def lost_files(self, landings: DataFrame) -> DataFrame:
        """A ``path`` of each file that has no readable version among ``landings``, which must have been handled."""
        files = (
            self.handled()
            .join(landings.select(*VERSION), list(VERSION), "left_semi")
            .groupBy("file_id")
        )
        return files.agg(
            F.expr("max(path) AS path"), F.expr("any(readable) AS usable")
        ).filter("NOT usable")[["path"]]

    def rows(
        self, entries: DataFrame, target: Target, columns: Collection[str] | None = None
    ) -> DataFrame:
        """Read a target's typed rows for the given :meth:`current` entries, scanning only their partitions.

        Each row also has its file's ``path``, ``landed_at`` and ``season``, and its ``position`` in that file. Records
        without a date inherit the entry's. Spark deserializes every field in the JSON read schema, even unused ones,
        so pass ``columns`` to prune the schema. Required columns are always included.

        Raises:
            FileNotFoundError: A partition listed in the manifest is missing, so its dates would load as empty.
        """
        entries = entries.filter(
            (col("entity") == target.entity) & (col("records") > 0)
        )
        partition_path = concat(lit("run="), "run", lit("/season="), season_folder())
        (partitions,) = entries.agg(collect_set(partition_path)).first()
        selected_cols = [
            name
            for name in target.fields
            if columns is None or name in (*columns, *target.table.required)
        ]
        fields_ddl = ", ".join(
            dict.fromkeys(f"`{target.fields[name]}`: string" for name in selected_cols)
        )
        scope = f"{storage.glob_any_of(partitions)}/entity={target.entity}"
        if len(storage.matching(self._spark, f"{self._records}/{scope}")) < len(
            partitions
        ):
            raise FileNotFoundError(
                f"{self._records} lacks records that its manifest lists"
            )
        lines = read_jsonl(
            self._spark,
            self._records,
            scope,
            f"record struct<{fields_ddl}>, run bigint",
        )

        cast_exprs = (
            f"{expr} AS `{name}`"
            for name, expr in typed_columns(target, "record").items()
            if name in selected_cols
        )
        records = lines.selectExpr(
            "run", "path", "position", "season", "season_type", *cast_exprs
        )
        join_keys = ["run", "path", *({"game_date"} & set(target.fields))]
        return lookup_join(
            records, entries.select("run", "game_date", *VERSION), join_keys, "inner"
        ).drop("run")

    def quarantine(self) -> DataFrame:
        """Return one row per unreadable landing or invalid record of a staged file, with the ``run`` that found it."""
        quarantine_df = storage.read_folder(
            self._spark, self._quarantine, f"{QUARANTINE_DDL}, run bigint"
        )
        return quarantine_df.filter(col("run") <= self.last_run())

    def _stage(self, files: DataFrame, validated_df: DataFrame, run_id: int) -> None:
        """Write and commit a run's output, overwriting any partial output from an interrupted attempt."""
        feed = self.feed
        game_date = F.expr(
            typed_columns(feed.targets[0]).get("game_date", "CAST(NULL AS date)")
        )

        def parse_fallback(split_df: DataFrame) -> DataFrame:
            records = checked(
                file_records(fallback_files(split_df), feed).filter(
                    "record IS NOT NULL"
                ),
                *feed.targets,
            )
            return records.withColumn("game_date", when(is_valid(), game_date)).drop(
                "fields"
            )

        with cached(
            split_files(files.select(*_LANDING, "body"), feed)
        ) as split_df, cached(parse_fallback(split_df)) as fallback_df:
            # Materialize the caches first so the three writes do not tie up cores waiting for the same blocks.
            fallback_df.count()
            records = (
                fast_path_records(split_df, feed)
                .withColumn("errors", array())
                .unionByName(fallback_df)
            )

            def write_records() -> None:
                write_jsonl(
                    records.filter(is_valid()),
                    f"{self._records}/run={run_id}",
                    season_scope(None),
                )

            def write_quarantine() -> None:
                unreadable_df = rejected_files(
                    validated_df.filter("NOT readable"), feed, unreadable_reason()
                )
                quarantine_df = storage.rebalance_by(
                    invalid_records(fallback_df, feed).unionByName(unreadable_df)
                )
                quarantine_df.write.parquet(
                    f"{self._quarantine}/run={run_id}", "overwrite"
                )

            def write_manifest() -> None:
                counts = records.groupBy(
                    *_LANDING, lit(True).alias("readable"), "entity", "game_date"
                ).agg(
                    count_if(is_valid()).alias("records"),
                    count_if(~is_valid()).alias("invalid"),
                )
                self._manifest.prepare(union_all([validated_df.drop("body"), counts]))

            run_in_parallel(
                self._spark,
                operator.call,
                [write_records, write_quarantine, write_manifest],
            )
        self._manifest.commit()
