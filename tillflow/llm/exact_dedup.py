"""Exact deduplication against an index of previously seen documents.

The index is a minimal perfect hash over the distinct historical digests, in shards of bounded size.
Each slot stores a full digest and the id of its canonical document (the `winner`). A document is a
duplicate if its digest is in the index and its bytes match the canonical document's. The remaining
documents are deduplicated against each other.

Texts are compared after ASCII lower-casing, and null text is treated as empty. Input rows are
deduplicated by `doc_id`, keeping the greatest text and dropping null ids. Other columns are
ignored. Empty input produces an empty index or an empty result.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.blocks import Columns, flatten_to_bytes, map_blocks
from tillflow.llm.corpus import select_deduplicated_texts, stage
from tillflow.llm.perfect_hash import PerfectHash
from tillflow.operators.joins import join_lookup
from tillflow.sources.scratch import Staged

Digest = Callable[[bytes], bytes]

_UINT64S_PER_DIGEST = 4
_SHARD_SCHEMA = "shard long, shards long, levels array<long>, bits binary, digests binary, winners binary"


def sha256(text: bytes) -> bytes:
    """Compute the default SHA-256 digest. Custom digest functions must also return 32 bytes."""
    return hashlib.sha256(text).digest()


@dataclass(frozen=True)
class DigestIndex:
    """A sharded index of the distinct texts in a set of historical documents.

    Attributes:
        table: One row per shard, containing its perfect hash function and slots.
        shards: Number of shards that the digests are hash-partitioned into.
        texts: Historical `doc_id` and `text` rows, referenced by the canonical ids in the slots.
        digest: Function used to compute the digests.
    """

    table: DataFrame
    shards: int
    texts: DataFrame
    digest: Digest = sha256

    @classmethod
    def build(
        cls, history: DataFrame, shard_keys: int = 20_000, digest: Digest = sha256
    ) -> DigestIndex:
        """Index `history`, about `shard_keys` texts per shard, keeping each text's max `doc_id`."""
        texts = select_deduplicated_texts(history)
        canonical_ids = (
            _compute_digests(texts, digest)
            .groupBy("digest")
            .agg(F.max("doc_id").alias("winner"))
        )
        with stage(canonical_ids) as staged:
            n_shards = staged.stats["count"] // shard_keys + 1

            def build_shard(entries: pa.Table) -> pa.Table:
                return _build_shard(entries, n_shards)

            by_shard = _assign_shards(staged.rows, n_shards).groupBy("shard")
            return cls(
                stage(by_shard.applyInArrow(build_shard, _SHARD_SCHEMA)).rows,
                n_shards,
                texts,
                digest,
            )

    def save(self, path: str) -> None:
        """Write the index to a new directory, for deduplicating later loads."""
        self.table.write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, history: DataFrame, digest: Digest = sha256
    ) -> DigestIndex:
        """Load a saved index that was built from `history`."""
        table = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        n_shards = table.agg(F.max("shards")).first()[0] or 1
        return cls(table, n_shards, select_deduplicated_texts(history), digest)

    def winners(self, digests: DataFrame) -> DataFrame:
        """Look up distinct `digest` values; return matches with their canonical id (`winner`)."""
        queries = _assign_shards(digests, self.shards).groupBy("shard")
        return queries.cogroup(self.table.groupBy("shard")).applyInArrow(
            _look_up_digests, "digest binary, winner long"
        )


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Assign each document a `keep_id`, the id of the canonical document for its text.

    This is the indexed id if the text appears in the history, and otherwise the text's largest
    `doc_id`. If `index` is omitted, the upper half of the ids is used as the history, so the
    largest id is always kept.

    Returns `doc_id`, `keep_id`, `group_size` (within `docs`), `kept` and the text's `digest`.
    """
    texts = select_deduplicated_texts(docs)
    if index is None:
        median_id = texts.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
        index = DigestIndex.build(texts.filter(F.col("doc_id") >= F.lit(median_id)))

    with stage(_compute_digests(texts, index.digest)) as digests:
        max_ids = digests.rows.groupBy("digest").agg(F.max("doc_id").alias("largest"))
        keep_ids = max_ids.join(
            index.winners(max_ids.select("digest")), "digest", "left"
        ).select(
            "digest",
            F.coalesce("winner", "largest").alias("keep_id"),
            F.col("winner").isNotNull().alias("member"),
        )
        candidates = stage(join_lookup(digests.rows, keep_ids, "digest"))
    with candidates, _stage_collisions(
        candidates.rows, texts, index.texts
    ) as collisions:
        ids_by_text = collisions.rows.groupBy("text").agg(
            F.max("doc_id").alias("own_id")
        )
        corrections = join_lookup(collisions.rows, ids_by_text, "text").drop("text")
        resolved = stage(
            candidates.rows.join(corrections, "doc_id", "left").select(
                "doc_id", F.coalesce("own_id", "keep_id").alias("keep_id"), "digest"
            )
        ).rows
    group_sizes = resolved.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    return join_lookup(resolved, group_sizes, "keep_id").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )


def _stage_collisions(
    candidates: DataFrame, texts: DataFrame, history: DataFrame
) -> Staged:
    """Stage `doc_id` and lower-cased `text` for documents that differ from their canonical text."""
    duplicates = candidates.filter("doc_id != keep_id").drop("digest")
    ids = duplicates.select(
        F.explode(F.array("doc_id", "keep_id")).alias("doc_id")
    ).distinct()
    text = F.col("text")
    kept_text = F.col("kept_text")
    is_match = text.eqNullSafe(kept_text) | _ascii_lower(text).eqNullSafe(
        _ascii_lower(kept_text)
    )
    with stage(texts.join(ids, "doc_id", "left_semi")) as candidate_texts:
        canonical_texts = history.withColumn("member", F.lit(True)).unionByName(
            candidate_texts.rows.withColumn("member", F.lit(False))
        )
        pairs = join_lookup(
            duplicates.join(candidate_texts.rows, "doc_id"),
            canonical_texts.toDF("keep_id", "kept_text", "member"),
            ["keep_id", "member"],
        )
        return stage(
            pairs.filter(~is_match).select("doc_id", _ascii_lower(text).alias("text"))
        )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _compute_digests(texts: DataFrame, digest: Digest) -> DataFrame:
    return map_blocks(
        texts, partial(_digest_block, digest=digest), "doc_id long, digest binary"
    )


def _digest_block(block: pa.RecordBatch, digest: Digest) -> Columns:
    normalised = pc.ascii_lower(block["text"]).cast(pa.binary())
    return {
        "doc_id": block["doc_id"],
        "digest": [digest(text) for text in normalised.to_pylist()],
    }


def _assign_shards(df: DataFrame, n_shards: int) -> DataFrame:
    return df.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(n_shards)))


def _digests_to_keys(digests: bytes | np.ndarray) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, _UINT64S_PER_DIGEST)


def _build_shard(entries: pa.Table, n_shards: int) -> pa.Table:
    keys = _digests_to_keys(flatten_to_bytes(entries["digest"].combine_chunks())[0])
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    shard = {
        "shard": entries["shard"][0].as_py(),
        "shards": n_shards,
        "levels": perfect_hash.levels,
        "bits": perfect_hash.bits,
        "digests": keys[slot_order].tobytes(),
        "winners": entries["winner"].to_numpy()[slot_order].astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _look_up_digests(asked: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(asked) or not len(stored):
        return pa.schema({"digest": pa.binary(), "winner": pa.int64()}).empty_table()
    shard = stored.to_pylist()[0]
    digests = asked["digest"].combine_chunks()
    keys = _digests_to_keys(flatten_to_bytes(digests)[0])
    slots = PerfectHash(shard["levels"], shard["bits"]).slots(keys)
    in_index = (_digests_to_keys(shard["digests"])[slots] == keys).all(axis=1)
    canonical_ids = np.frombuffer(shard["winners"], "<i8")[slots[in_index]]
    return pa.table({"digest": digests.filter(in_index), "winner": canonical_ids})
