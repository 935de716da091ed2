"""Match URLs against allow and block rules using a sorted array of 64-bit digests.

A rule list within the size limit is written to a single file that each node fetches once and its
workers memory-map, which avoids shuffling the pages. A larger list is sharded by host, and the
URLs are shuffled to the relevant shards instead.
"""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import lengths_to_offsets
from ledgerflow.llm.batches import (
    Columns,
    map_groups,
    to_numpy,
    to_utf8_bytes,
    with_computed_columns,
)
from ledgerflow.llm.storage import store, store_file
from ledgerflow.operators.lookup import lookup_join

ALLOW, BLOCK = "allow", "block"
MAX_MAPPED_BYTES = 128 * 2**20

_BYTES_PER_ENTRY = 17
_PROBES_PER_TASK = 500_000
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def digests_of(keys: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit xxhash of each key."""
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))


class RuleMatch(NamedTuple):
    """A matching rule, compared by rule length and then host length. The greatest match wins."""

    length: int
    host_length: int
    rule: str
    verdict: str


class DigestArray:
    """Read-only, zero-copy view of a rule index serialized by ``build``.

    The layout starts with 64-bit integers: two counts and the maximum host length, the distinct
    path lengths, the sorted digests and the key offsets. These are followed by a one-byte block
    flag per rule and then the keys, each formatted as ``host#path``.
    """

    def __init__(self, content: np.ndarray) -> None:
        num_lengths, num_entries, self._longest_host = content[:24].view("<i8").tolist()
        sections = np.split(
            content[24:], np.cumsum([num_lengths, num_entries, num_entries + 1]) * 8
        )
        self._path_lengths = sections[0].view("<i8").tolist()
        self._digests = sections[1].view("<u8")
        self._blocks = sections[3][:num_entries]
        buffers = [
            None,
            pa.py_buffer(sections[2]),
            pa.py_buffer(sections[3][num_entries:]),
        ]
        self._keys = pa.Array.from_buffers(pa.large_binary(), num_entries, buffers)

    @staticmethod
    def build(rules: pa.Table) -> bytes:
        """Serialize distinct rules with the columns ``host``, ``path`` and ``blocks``."""
        hosts = to_utf8_bytes(rules["host"])
        paths = to_utf8_bytes(rules["path"])
        keys = [host + b"#" + path for host, path in zip(hosts, paths)]
        digests = digests_of(keys)
        order = np.argsort(digests)
        keys = [keys[index] for index in order]
        lengths = sorted(set(map(len, paths)))
        sections = (
            np.array(
                [len(lengths), len(keys), max(map(len, hosts), default=0), *lengths],
                "<i8",
            ),
            digests[order].astype("<u8"),
            lengths_to_offsets(list(map(len, keys))).astype("<i8"),
            to_numpy(rules["blocks"])[order].astype(np.uint8),
        )
        return b"".join([*(section.tobytes() for section in sections), *keys])

    def find(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's index, or -1 if absent. Compare keys to resolve hash collisions."""
        digests = digests_of(keys)
        probe_keys = pa.array(keys, pa.large_binary())
        indices = np.full(len(keys), -1)
        probes = np.arange(len(keys))
        entries = np.searchsorted(self._digests, digests)
        while len(probes):
            is_candidate = entries < len(self._digests)
            is_candidate[is_candidate] = (
                self._digests[entries[is_candidate]] == digests[probes[is_candidate]]
            )
            probes = probes[is_candidate]
            entries = entries[is_candidate]
            is_match = to_numpy(
                pc.equal(self._keys.take(entries), probe_keys.take(probes))
            )
            indices[probes[is_match]] = entries[is_match]
            probes = probes[~is_match]
            entries = entries[~is_match] + 1
        return indices

    def _possible_keys(self, host: bytes, path: bytes) -> Iterator[bytes]:
        prefixes = [
            b"#" + path[:length] for length in self._path_lengths if length <= len(path)
        ]
        start = 0
        while True:
            if len(host) - start <= self._longest_host:
                yield from (host[start:] + prefix for prefix in prefixes)
            if not (start := host.find(b".", start) + 1):
                return

    def best_matches(self, hosts: pa.Array, paths: pa.Array) -> list[RuleMatch | None]:
        """Return the highest-precedence matching rule for each host and path, or ``None``."""
        keys = [
            list(self._possible_keys(*url))
            for url in zip(to_utf8_bytes(hosts), to_utf8_bytes(paths))
        ]
        rows = np.repeat(np.arange(len(keys)), list(map(len, keys)))
        entries = self.find([key for url_keys in keys for key in url_keys])
        rows = rows[entries >= 0]
        entries = entries[entries >= 0]
        best: list[RuleMatch | None] = [None] * len(keys)
        for row, key, is_blocked in zip(
            rows, to_utf8_bytes(self._keys.take(entries)), self._blocks[entries]
        ):
            host, _, path = key.decode().partition("#")
            match = RuleMatch(
                len(host + path), len(host), host + path, BLOCK if is_blocked else ALLOW
            )
            best[row] = max(match, best[row] or match)
        return best


_MATCH_SCHEMA = (
    "_match struct<length int, host_length int, rule string, verdict string>"
)


@lru_cache(maxsize=4)
def _mmap_digest_array(file_name: str) -> DigestArray:
    return DigestArray(np.memmap(SparkFiles.get(file_name), np.uint8, "r"))


def _match_in_file(file_name: str, batch: pa.RecordBatch) -> Columns:
    return {
        "_match": _mmap_digest_array(file_name).best_matches(
            batch["host"], batch["path"]
        )
    }


def _match_in_mapped_file(urls: DataFrame, rules: DataFrame) -> DataFrame:
    path = store_file(urls.sparkSession, DigestArray.build(rules.toArrow()), ".digests")
    urls.sparkSession.sparkContext.addFile(path)
    match_batch = partial(_match_in_file, path.rpartition("/")[2])
    return with_computed_columns(urls, ["path", "host"], match_batch, _MATCH_SCHEMA)


def _match_in_shard(rows: pa.Table) -> Columns:
    rules, probes = (
        rows.filter(predicate(rows["blocks"]))
        for predicate in (pc.is_valid, pc.is_null)
    )
    rule_index = DigestArray(np.frombuffer(DigestArray.build(rules), np.uint8))
    matches = [
        match
        for batch in probes.to_batches(max_chunksize=10_000)
        for match in rule_index.best_matches(batch["host"], batch["path"])
    ]
    return {"host": probes["host"], "path": probes["path"], "_match": matches}


def _match_in_shards(urls: DataFrame, rules: DataFrame, num_shards: int) -> DataFrame:
    """Match each distinct URL in its domain suffixes' shards, salting hot shards across tasks."""
    labels = "split(host, '[.]')"
    domains = f"transform({labels}, (label, at) -> substring_index(host, '.', -1 - at))"
    domain_shards = (
        f"transform({domains}, domain -> pmod(xxhash64(domain), {num_shards}))"
    )
    distinct_urls = urls.select("host", "path").distinct()
    probes = store(
        distinct_urls.selectExpr(
            "*", f"explode(array_distinct({domain_shards})) AS shard"
        )
    )
    task_counts = store(
        probes.groupBy("shard").agg(F.ceil(F.count("*") / _PROBES_PER_TASK).alias("n"))
    )
    salted_probes = lookup_join(probes, task_counts, ["shard"]).selectExpr(
        "host",
        "path",
        "boolean(NULL) AS blocks",
        "shard",
        "pmod(xxhash64(host, path), n) AS task",
    )
    sharded_rules = rules.withColumn("shard", F.pmod(F.xxhash64("host"), num_shards))
    replicated_rules = lookup_join(
        sharded_rules, task_counts, ["shard"], "inner"
    ).selectExpr(
        "host", "path", "blocks", "shard", "explode(sequence(0, n - 1)) AS task"
    )
    matches = map_groups(
        salted_probes.unionByName(replicated_rules),
        ["shard", "task"],
        _match_in_shard,
        f"host string, path string, {_MATCH_SCHEMA}",
    )
    best_matches = (
        matches.dropna().groupBy("host", "path").agg(F.max("_match").alias("_match"))
    )
    keyed_pages = urls.select("host", "path", F.struct("*").alias("page"))
    return lookup_join(keyed_pages, best_matches, ["host", "path"]).select(
        "page.*", "_match"
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each row's ``url``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule wins, with ties going to
    the longer host, and block overrides allow when rules conflict. If no rule matches, ``rule`` is
    null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. A null rule path is treated as
    empty, and rules with a null host or unknown verdict are ignored. The four output columns
    overwrite existing columns of the same name; other columns pass through.
    """
    distinct_rules = store(
        rules.where(F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
    )
    entry_bytes = F.octet_length("host") + F.octet_length("path") + 1 + _BYTES_PER_ENTRY
    total_bytes = distinct_rules.agg(F.sum(entry_bytes)).first()[0] or 0

    url = F.col("url").cast("string")
    urls = pages.drop("_match").withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    if total_bytes <= max_mapped_bytes:
        matched = _match_in_mapped_file(urls, distinct_rules)
    else:
        matched = _match_in_shards(
            urls, distinct_rules, math.ceil(8 * total_bytes / max_mapped_bytes)
        )
    verdict = F.coalesce("_match.verdict", F.lit(default))
    return matched.withColumns({"rule": F.col("_match.rule"), "verdict": verdict}).drop(
        "_match"
    )
