"""URL filtering with allow and block rules on hosts and paths, backed by a memory-mapped index of sorted digests.

The index has one entry per rule, and one per host that lists the lengths of that host's rule paths. A lookup first
probes the URL's host and its parent domains, and then only the path prefixes of the lengths found.
Each executor fetches the index files once and all its workers share the mapped memory. URLs are never shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from hoopstats.llm.arrays import concat_ranges
from hoopstats.llm.frames import column, apply_in_slices, with_struct_fields
from hoopstats.llm.mapped import MAX_MAPPED_BYTES, MappedTable, build_mapped_tables
from hoopstats.runtime import checkpointed

ALLOW, BLOCK = "allow", "block"
# Must match the seed of Spark's xxhash64, which partitions the entries into shards.
_SEED = 42
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ENTRY_OVERHEAD_BYTES = 32


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if absent."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?``, ``#`` or the end; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class RuleIndex:
    """Sorted index entries for each non-empty shard, memory-mapped within the Spark application that built them."""

    shards: Mapping[int, MappedTable]
    n_shards: int
    longest_key: int

    def best_rules(self, hosts: pa.Array, paths: pa.Array) -> dict[str, pa.Array]:
        """Return the longest matching rule and its verdict for each host and path, or nulls if no rule matches."""
        hosts, paths = hosts.to_pylist(), paths.to_pylist()
        domains = [
            (row, domain)
            for row, host in enumerate(hosts)
            for domain in self._domains(host)
        ]
        candidates = [
            (row, domain + paths[row][:length], len(domain))
            for (row, domain), lengths in zip(
                domains, self._probe([domain for _, domain in domains], "path_lengths")
            )
            for length in lengths or ()
            if length <= len(paths[row])
        ]
        candidates.sort(key=lambda candidate: (len(candidate[1]), candidate[2]))
        rules = [None] * len(hosts)
        verdicts = [None] * len(hosts)
        for (row, rule, _), verdict in zip(
            candidates, self._probe([rule for _, rule, _ in candidates], "verdict")
        ):
            if verdict:
                rules[row], verdicts[row] = rule, verdict
        return {
            "rule": pa.array(rules, pa.string()),
            "verdict": pa.array(verdicts, pa.string()),
        }

    def _domains(self, host: str) -> list[str]:
        """Return the host and its parent domains, skipping any that exceed the longest index key."""
        suffix = f".{host}"[-self.longest_key - 1 :]
        return [suffix[i + 1 :] for i, char in enumerate(suffix) if char == "."]

    def _probe(self, keys: Sequence[str], field: str) -> list:
        """Look up ``field`` for each key, or None if absent. Compare the stored key to rule out hash collisions."""
        digests = _digests(keys)
        key_array = pa.array(keys, pa.string())
        results = [None] * len(keys)
        for shard, table in self.shards.items():
            entries = table.open()
            stored_digests = entries["digest"].to_numpy()
            key_indices = np.flatnonzero(digests % self.n_shards == shard)
            starts = stored_digests.searchsorted(digests[key_indices], "left")
            sizes = stored_digests.searchsorted(digests[key_indices], "right") - starts
            key_indices = np.repeat(key_indices, sizes)
            entry_indices = concat_ranges(starts, sizes)
            is_match = pc.equal(
                key_array.take(key_indices), entries["key"].take(entry_indices)
            ).to_numpy(zero_copy_only=False)
            for i, value in zip(
                key_indices[is_match],
                entries[field].take(entry_indices[is_match]).to_pylist(),
            ):
                results[i] = value
        return results


def build_rule_index(
    rules: DataFrame, shard_bytes: int = 32 << 20, max_bytes: int = MAX_MAPPED_BYTES
) -> RuleIndex:
    """Build an index in shared scratch space from rules with ``host``, ``path`` and ``verdict`` columns.

    Shards of about ``shard_bytes`` each are sorted on the executors. Every executor keeps a copy on local disk, so an
    index larger than ``max_bytes`` is rejected; the default allows on the order of a hundred million rules.

    A null path is treated as empty and matches every path. Rules that have no host or can never match are ignored. If
    duplicate rules conflict, ``block`` takes precedence. Any verdict other than ``allow``, including null, blocks.
    """
    normalized_rules = rules.select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        when(col("verdict") == ALLOW, ALLOW).otherwise(BLOCK).alias("verdict"),
    )
    valid_rules = normalized_rules.filter(
        col("host").rlike(r"\A[^/]+\z") & col("path").rlike(r"\A(/|\z)")
    )
    raw_entries = valid_rules.selectExpr(
        "stack(2, host, NULL, length(path), host || path, verdict, NULL) AS (key, verdict, size)"
    )
    entries = checkpointed(
        raw_entries.groupBy("key").agg(
            F.max("verdict").alias("verdict"), collect_set("size").alias("path_lengths")
        )
    )
    index_bytes, max_key_length = entries.agg(
        F.sum(octet_length("key") + _ENTRY_OVERHEAD_BYTES), F.max(F.length("key"))
    ).first()
    if index_bytes is None:
        return RuleIndex({}, 1, 0)
    n_shards = math.ceil(index_bytes / shard_bytes)
    return RuleIndex(
        build_mapped_tables(
            entries, xxhash64("key"), n_shards, _sort_by_digest, max_bytes
        ),
        n_shards,
        max_key_length,
    )


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. ``rule`` is the rule's host
    and path concatenated; the longest match takes precedence, with ties broken by the longer host. Unmatched URLs,
    including null, empty and malformed ones, get the ``default`` verdict. Each row is evaluated independently,
    regardless of length, so duplicate rows get the same verdict and empty input produces empty output. Other columns
    pass through, unless they share a name with one of the four output columns.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    utf8_url = make_valid_utf8(column(url))
    parsed = with_struct_fields(
        pages,
        struct(url_host(utf8_url).alias("host"), url_path(utf8_url).alias("path")),
    )
    best_match = apply_in_slices(
        index.best_rules, "rule string, verdict string", col("host"), col("path")
    )
    return with_struct_fields(parsed, best_match).withColumn(
        "verdict", coalesce("verdict", lit(default))
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digests(keys: Sequence[str]) -> np.ndarray:
    return np.array(
        [xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys], np.uint64
    ).view(np.int64)


def _sort_by_digest(entries: pa.Table) -> pa.Table:
    return entries.append_column(
        "digest", [_digests(entries["key"].to_pylist())]
    ).sort_by("digest")
