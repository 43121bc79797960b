"""URL allowlists and blocklists, backed by a memory-mapped array of sorted 64-bit digests.

Spark hashes and sorts the rules into shards. Each executor fetches and memory-maps them once, and
all its Python workers share them, so the input rows are never shuffled. Each batch of URLs is
looked up by binary search, first by host and then by path, and each hit is verified against the
stored string. Rule sets too large for an executor's disk fall back to a join with the same result.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    shiftright,
    struct,
    translate,
    xxhash64,
)

from tallyhouse.llm.tasks import prepare_workers, to_struct_array
from tallyhouse.llm.words import concat_ranges
from tallyhouse.operators.picking import first_row_per_group
from tallyhouse.operators.skew import spread_join
from tallyhouse.scratch import materialize, materialize_with

ALLOW, BLOCK = "allow", "block"
MAX_INDEX_BYTES = 16 << 30

_SPARK_HASH_SEED = 42
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class RuleIndex:
    """Sorted rule `entries` and the SparkFiles names of their `shards` (None if they were not distributed)."""

    entries: DataFrame
    shards: tuple[str, ...] | None
    longest_host: int
    digest_bits: int


def build_index(
    rules: DataFrame, digest_bits: int = 64, max_bytes: int = MAX_INDEX_BYTES
) -> RuleIndex:
    """Index `rules` (`host`, `path`, `verdict`) and distribute the shards to executors if they fit in `max_bytes`.

    Rules without a host are ignored, and rules without a path cover the whole host. If duplicate rules
    conflict, `block` takes precedence. Raises ValueError for an unknown verdict or a path without a leading slash.
    """
    rules = rules.filter("host != ''").select(
        _lower_ascii(col("host")).alias("host"),
        expr("coalesce(path, '') AS path"),
        "verdict",
    )
    is_valid = f"coalesce(verdict IN ('{ALLOW}', '{BLOCK}'), false) AND left(path, 1) IN ('', '/')"
    # Each host entry stores the path lengths of its rules, so only those prefixes need a lookup.
    entries = (
        rules.selectExpr(
            "host || path AS key",
            "verdict",
            "int(NULL) AS length",
            f"{is_valid} AS valid",
        )
        .union(rules.selectExpr("host", "NULL", "length(path)", "true"))
        .groupBy("key")
        .agg(
            *map(
                expr,
                [
                    "max(verdict) AS verdict",
                    "collect_set(length) AS lengths",
                    "every(valid) AS valid",
                ],
            )
        )
        .withColumn("digest", shiftright(xxhash64("key"), 64 - digest_bits))
    )
    sorted_entries, metrics = materialize_with(
        entries.repartitionByRange("digest").sortWithinPartitions("digest"),
        invalid="count_if(NOT valid)",
        longest_host="coalesce(max(if(size(lengths) > 0, length(key), 0)), 0)",
        size="coalesce(sum(octet_length(key) + 4 * size(lengths) + 32), 0)",
    )
    if metrics["invalid"]:
        raise ValueError(
            f"{metrics['invalid']} rules have an unknown verdict or a path without a leading slash"
        )
    if metrics["size"] > max_bytes:
        return RuleIndex(sorted_entries, None, metrics["longest_host"], digest_bits)
    files = sorted(sorted_entries.inputFiles())
    for file in files:
        rules.sparkSession.sparkContext.addFile(file)
    return RuleIndex(
        sorted_entries,
        tuple(file.rpartition("/")[2] for file in files),
        metrics["longest_host"],
        digest_bits,
    )


def classify_urls(
    df: DataFrame, index: RuleIndex, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` and its `verdict` to `df`, replacing columns with those names.

    The host follows the first `://` and is ASCII-lowercased; the path ends at `?` or `#`. Both are
    empty if the URL is null or has no `://`. A rule matches its host and all subdomains when its
    path is a prefix of the URL path. The longest rule wins, with ties broken by the longer host.
    If no rule matches, `rule` is null and the verdict is `default`.
    """
    host, path = (
        regexp_extract(coalesce(url_col, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = df.select(
        struct("*").alias("row"), _lower_ascii(host).alias("host"), path.alias("path")
    )
    classified = (
        _match_rules_by_join(parsed, index)
        if index.shards is None
        else _match_rules_by_index(parsed, index)
    )
    columns = {name: col("row")[name] for name in df.columns}
    columns |= {name: col(name) for name in ("host", "path", "rule")}
    columns["verdict"] = coalesce("verdict", lit(default))
    return classified.select(*(value.alias(name) for name, value in columns.items()))


class SortedDigests:
    """Executor-side reader for the shards of a `RuleIndex`."""

    def __init__(self, shards: Sequence[str], digest_bits: int):
        self._shift = 64 - digest_bits
        self._shards = [
            batch
            for name in shards
            for batch in _memory_map_shard(SparkFiles.get(name))
            if len(batch)
        ]

    def look_up(self, keys: Sequence[str], column: str) -> Iterator[tuple[int, object]]:
        """Yield the position in `keys` and the `column` value for each key found in the index."""
        hashes = (
            xxhash.xxh64_intdigest(key.encode(), _SPARK_HASH_SEED) for key in keys
        )
        key_digests = (
            np.fromiter(hashes, np.uint64, len(keys)).view(np.int64) >> self._shift
        )
        key_array = pa.array(keys, pa.string())
        for shard in self._shards:
            digests = shard["digest"].to_numpy()
            key_indices = np.flatnonzero(
                (key_digests >= digests[0]) & (key_digests <= digests[-1])
            )
            starts, ends = (
                np.searchsorted(digests, key_digests[key_indices], side)
                for side in ("left", "right")
            )
            key_indices, entry_indices = np.repeat(
                key_indices, ends - starts
            ), concat_ranges(starts, ends - starts)
            is_match = np.asarray(
                pc.equal(shard["key"].take(entry_indices), key_array.take(key_indices))
            )
            yield from zip(
                key_indices[is_match].tolist(),
                shard[column].take(entry_indices[is_match]).to_pylist(),
            )


def _match_rules_by_index(urls: DataFrame, index: RuleIndex) -> DataFrame:
    prepare_workers(urls.sparkSession)
    shards = index.shards
    max_host_length = index.longest_host
    digest_bits = index.digest_bits

    @arrow_udf("rule string, verdict string")
    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        digests = SortedDigests(shards, digest_bits)
        for hosts, paths in batches:
            yield _longest_rules(
                digests, hosts.to_pylist(), paths.to_pylist(), max_host_length
            )

    return urls.withColumn("decision", match_rules("host", "path")).select(
        "*", "decision.*"
    )


def _match_rules_by_join(urls: DataFrame, index: RuleIndex) -> DataFrame:
    """Run the host and path lookups of `_longest_rules` as joins."""
    labels = f"split(right('.' || host, {index.longest_host + 1}), '[.]') AS labels"
    domains = "transform(labels, (_, at) -> array_join(slice(labels, at + 2, size(labels)), '.'))"
    distinct_urls = materialize(urls.select("host", "path").distinct())
    domain_keys = distinct_urls.selectExpr("*", labels).selectExpr(
        "host", "path", f"explode({domains}) AS key"
    )
    prefixes = (
        "transform(filter(lengths, n -> n <= length(path)), n -> key || left(path, n))"
    )
    candidates = spread_join(domain_keys, index.entries, ["key"], "inner").selectExpr(
        "host", "path", "key AS domain", f"explode({prefixes}) AS rule"
    )
    rules = index.entries.selectExpr("key AS rule", "verdict").dropna()
    matches = spread_join(materialize(candidates), rules, ["rule"], "inner")
    best_matches = first_row_per_group(
        matches, ["host", "path"], [F.length("rule").desc(), F.length("domain").desc()]
    )
    return spread_join(urls, best_matches, ["host", "path"])


def _longest_rules(
    digests: SortedDigests, hosts: list[str], paths: list[str], max_host_length: int
) -> pa.Array:
    domains = [
        (row, domain)
        for row, host in enumerate(hosts)
        for domain in _domains(host, max_host_length)
    ]
    candidates = []
    for i, lengths in digests.look_up([domain for _, domain in domains], "lengths"):
        row, domain = domains[i]
        candidates += [
            (row, domain, domain + paths[row][:length])
            for length in lengths
            if length <= len(paths[row])
        ]
    candidates.sort(key=lambda candidate: (len(candidate[2]), len(candidate[1])))
    rules = [None] * len(hosts)
    verdicts = [None] * len(hosts)
    for i, verdict in sorted(
        digests.look_up([rule for *_, rule in candidates], "verdict")
    ):
        if verdict is not None:
            row, _, rule = candidates[i]
            rules[row], verdicts[row] = rule, verdict
    return to_struct_array(
        rule=pa.array(rules, pa.string()), verdict=pa.array(verdicts, pa.string())
    )


def _domains(host: str, max_length: int) -> list[str]:
    """Return `host` and its parent domains, excluding any longer than `max_length` characters."""
    labels = f".{host}"[-max_length - 1 :].split(".")
    return [".".join(labels[start:]) for start in range(1, len(labels))]


def _memory_map_shard(parquet_path: str) -> list[pa.RecordBatch]:
    """Memory-map a fetched Parquet shard. The first worker to need it converts it to an adjacent Arrow IPC file."""
    arrow_path = f"{parquet_path}.arrow"
    if not os.path.exists(arrow_path):
        temp_path = f"{arrow_path}.{uuid.uuid4().hex}"
        with pq.ParquetFile(parquet_path) as shard, pa.ipc.new_file(
            temp_path, shard.schema_arrow
        ) as writer:
            for batch in shard.iter_batches(1 << 20, use_threads=False):
                writer.write(batch)
        os.replace(temp_path, arrow_path)
    return pa.ipc.open_file(pa.memory_map(arrow_path)).read_all().to_batches()


def _lower_ascii(text: Column) -> Column:
    return translate(text, _CAPITALS, _CAPITALS.lower())
