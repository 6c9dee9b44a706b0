"""Partition a corpus into size-bounded shards and find fingerprints that occur in more than one shard.

One Spark row per word or byte would be too expensive for operators that work at that granularity. Instead, each shard
emits its distinct fingerprints as packed arrays, one per bucket. A bucket receives a fingerprint at most once per
shard, no matter how often the passage is duplicated.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.llm.arrays import (
    distinct,
    from_binary,
    isin_sorted,
    lengths_to_offsets,
    find_duplicate_values,
    to_binary,
)
from ordersift.llm.corpus import null_safe_doc_id, text_or_empty
from ordersift.operators.scratch import materialize
from ordersift.session import get_shuffle_partitions

DEFAULT_SHARD_BYTES = 6 * 2**20

# Per-row overhead added to the text size, so that a corpus of empty texts is still split into shards.
_ROW_BYTES = 64


class Fingerprints(NamedTuple):
    """A shard's distinct fingerprints. The 64-bit ``routes`` select the buckets in which ``tags`` are compared."""

    routes: np.ndarray
    tags: np.ndarray

    @classmethod
    def short(cls, hashes: np.ndarray) -> "Fingerprints":
        """Deduplicate the hashes and derive 32-bit tags, for searches that filter out rare false positives later."""
        routes = distinct(hashes)
        return cls(routes, routes.astype(np.uint32))


# A shard's query fingerprints, plus optional probes that are only matched against other shards' queries.
type Offer = tuple[Fingerprints, Fingerprints | None]


@dataclass(frozen=True)
class Shards:
    """A corpus split into ``count`` shards, with columns ``shard``, ``doc_key``, ``doc_id`` and non-null ``text``.

    Each row has a unique key whose hash determines its shard. Keys are ordered by document ID, nulls first, with ties
    broken by the SHA-256 of the text.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int) -> "Shards":
        """Partition documents into shards of up to roughly ``shard_bytes``, spreading out duplicate texts and IDs."""
        keyed_df = docs.select(
            null_safe_doc_id().alias("doc_key"),
            F.col("doc_id").cast("bigint"),
            text_or_empty().alias("text"),
        )
        row_bytes = F.octet_length("text").cast("bigint") + _ROW_BYTES
        total_bytes, has_duplicate_keys = keyed_df.agg(
            F.zeroifnull(F.sum(row_bytes)), F.count_distinct("doc_key") < F.count("*")
        ).first()
        shard_count = max(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(total_bytes / shard_bytes),
        )
        unique_keyed_df = (
            _assign_unique_keys(keyed_df) if has_duplicate_keys else keyed_df
        )
        return cls(
            unique_keyed_df.select(assign_shard(F.col("doc_key"), shard_count), "*"),
            shard_count,
        )

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        messages: DataFrame | None = None,
    ) -> DataFrame:
        """Call ``func`` once per shard with its rows and the ``messages`` that have the same ``shard`` value."""
        shards = self.rows.groupBy("shard")
        if messages is None:
            return shards.applyInArrow(lambda docs: func(docs, pa.table({})), schema)
        # Re-alias the columns to avoid ambiguous references when the messages are derived from the same DataFrame.
        aliased_shards = self.rows.toDF(*self.rows.columns).groupBy("shard")
        return aliased_shards.cogroup(messages.groupBy("shard")).applyInArrow(
            lambda docs, shard_messages: func(docs, shard_messages), schema
        )

    def find_shared(
        self,
        emit_fingerprints: Callable[[pa.Table, pa.Table], Offer],
        tag_type: type,
        messages: DataFrame | None = None,
    ) -> DataFrame:
        """Find each shard's query fingerprints that also occur in another shard; see ``decode_shared_tags``."""
        bucket_count = self.count

        def build_requests(docs: pa.Table, shard_messages: pa.Table) -> pa.Table:
            queries, probes = emit_fingerprints(docs, shard_messages)
            shard = docs["shard"][0].as_py()
            requests = [_build_bucket_requests(queries, bucket_count, reply_to=shard)]
            if probes is not None:
                requests.append(
                    _build_bucket_requests(probes, bucket_count, reply_to=None)
                )
            return pa.concat_tables(requests)

        requests_df = self.apply(
            build_requests, "bucket bigint, shard bigint, tags binary", messages
        )
        return requests_df.groupBy("bucket").applyInArrow(
            lambda rows: _build_bucket_responses(rows, tag_type),
            "shard bigint, tags binary",
        )


def assign_shard(doc_key: Column, shard_count: int) -> Column:
    """Return the ``shard`` column, computed by hash-partitioning ``doc_key``."""
    return F.pmod(F.xxhash64(doc_key), F.lit(shard_count)).alias("shard")


def decode_shared_tags(responses: pa.Table, tag_type: type) -> np.ndarray:
    """Decode and sort the tags that ``find_shared`` returned for one shard."""
    return np.sort(from_binary(responses["tags"], tag_type)[0])


def _assign_unique_keys(keyed_df: DataFrame) -> DataFrame:
    """Assign each row a unique key, and materialize the result so the keys are stable across passes."""
    # The partition ID spreads exact duplicates across sort partitions. Unlike a random salt, it is stable on retry.
    tiebreakers = {"digest": F.sha2("text", 256), "origin": F.spark_partition_id()}
    sorted_df = keyed_df.withColumns(tiebreakers).orderBy("doc_key", *tiebreakers)
    return materialize(
        sorted_df.select(
            F.monotonically_increasing_id().alias("doc_key"), "doc_id", "text"
        )
    ).rows


def _build_bucket_requests(
    fingerprints: Fingerprints, bucket_count: int, reply_to: int | None
) -> pa.Table:
    bucket_ids = (
        ((fingerprints.routes >> np.uint64(32)) * np.uint64(bucket_count))
        >> np.uint64(32)
    ).astype(np.int64)
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets = distinct(bucket_ids)
    offsets = np.append(
        np.searchsorted(bucket_ids[order], nonempty_buckets), len(order)
    )
    shard = pa.repeat(pa.scalar(reply_to, pa.int64()), len(nonempty_buckets))
    return pa.table(
        {
            "bucket": nonempty_buckets,
            "shard": shard,
            "tags": to_binary(fingerprints.tags[order], offsets),
        }
    )


def _build_bucket_responses(requests: pa.Table, tag_type: type) -> pa.Table:
    duplicate_tags = find_duplicate_values(from_binary(requests["tags"], tag_type)[0])
    queries = requests.filter(requests["shard"].is_valid())
    tags, offsets = from_binary(queries["tags"], tag_type)
    is_shared = isin_sorted(tags, duplicate_tags)
    shared_offsets = lengths_to_offsets(is_shared)[offsets]
    responses = pa.table(
        {"shard": queries["shard"], "tags": to_binary(tags[is_shared], shared_offsets)}
    )
    return responses.filter(pa.array(np.diff(shared_offsets) > 0))
