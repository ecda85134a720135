"""Per-document shingle sets, prefixes and signatures for a Jaccard similarity join."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from reelstats.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    reduce_segments,
    tally,
)
from reelstats.llm.token_blocks import (
    Block,
    compute_corpus_totals,
    build_token_blocks,
    decode_sorted_totals,
)
from reelstats.llm.words import mix64
from reelstats.workspace import (
    compute_bucket_key,
    enable_bucketed_joins,
    stage_in_buckets,
    staged,
    staged_in_buckets,
)

_SHINGLE_SETS_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, n_shared long, digest binary,"
    " rarest array<long>, bitmap binary, shingles binary, home long"
)


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Stage a table of shingle sets, bucketed by ``home``, with a unique ``node`` per input row.

    Equal sets have the same 128-bit ``digest``, and at most ``n_shared`` of a set's shingles also
    occur in another document. For prefix filtering, shingles are ordered by document frequency:
    two sets whose similarity reaches ``threshold`` must share one of the first
    ``n - ceil(threshold * n) + 1`` shingles of each. ``rarest`` holds the shared shingles in that
    prefix, in the same order. Most sets have none and so cannot match any other set. The rest also
    get their sorted ``shingles`` and a ``bitmap``, at least on the lowest node of each digest.

    Prefix filtering works for any global ordering, so slightly overestimated document frequencies
    can add a candidate but never lose one. The sets themselves are compared by their full keys.
    """
    document = struct(col("doc_id").cast("long"), xxhash64("text")).cast(
        "struct<doc_id long, text_hash long>"
    )

    def count_doc_freqs(block: Block) -> tuple[np.ndarray, np.ndarray]:
        sets = _Sets.of(block, shingle_size)
        return sets.keys, np.bincount(sets.members)

    def build_set_rows(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block.unpack(block_table)
        columns = _Sets.of(block, shingle_size).describe(
            decode_sorted_totals(responses), threshold
        )
        columns["home"] = pa.repeat(block_table["home"][0], len(block.documents))
        return pa.table(
            dict(zip(("doc_id", "text_hash"), block.documents.flatten())) | columns
        )

    spark = docs.sparkSession
    bucket_key = compute_bucket_key(spark, "block")
    token_blocks = build_token_blocks(docs, document, lit(0)).withColumn(
        "home", bucket_key
    )
    with staged_in_buckets(token_blocks, "home") as blocks:
        n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
        totals = compute_corpus_totals(
            blocks.drop("home"), count_doc_freqs, n_tokens, short_keys=True
        )
        with staged(totals) as doc_freqs, enable_bucketed_joins(spark):
            responses = doc_freqs.withColumn("home", bucket_key).groupBy(
                "home", "block"
            )
            sets = (
                blocks.groupBy("home", "block")
                .cogroup(responses)
                .applyInArrow(build_set_rows, _SHINGLE_SETS_SCHEMA)
            )
            sets_with_ids = sets.withColumn("node", monotonically_increasing_id())
            return stage_in_buckets(sets_with_ids, "home")


def build_bitmap_signature(shingles: np.ndarray) -> bytes:
    """Build a signature of two to four bits per shingle, in which each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance between two signatures is at most the size
    of their sets' symmetric difference. XOR-folding a signature gives the signature of the same
    set at half the width. See Sandes et al., "Bitmap Filter" (2017).
    """
    n_bits = max(128, 2 << len(shingles).bit_length())
    flip_counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(flip_counts & 1).tobytes()


@dataclass(frozen=True)
class _Sets:
    """A block's distinct shingles in ascending order, and each document's indices into them."""

    keys: np.ndarray
    members: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: Block, shingle_size: int) -> "_Sets":
        n_words = np.diff(block.offsets) - 1
        # For a text shorter than the shingle size, the last n-gram is the whole text, padded.
        counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
        ends = concat_ranges(block.offsets[:-1] + n_words - counts, counts)
        keys, key_indices = np.unique(
            block.ngrams(shingle_size)[ends], return_inverse=True
        )
        pairs, _ = tally(lengths_to_segment_ids(counts) << 32 | key_indices)
        sizes = np.bincount(pairs >> 32, minlength=len(counts))
        return cls(keys, pairs & 0xFFFFFFFF, lengths_to_offsets(sizes))

    def describe(
        self, doc_freqs: np.ndarray, threshold: Fraction
    ) -> dict[str, pa.Array]:
        shingles = self.keys[self.members]
        doc_freqs = doc_freqs[self.members]
        sizes = np.diff(self.offsets)
        digest_halves = [
            reduce_segments(np.add, x, self.offsets)
            for x in (shingles, mix64(shingles))
        ]
        digests = [digest.tobytes() for digest in np.column_stack(digest_halves)]
        n_unique = reduce_segments(np.add, doc_freqs == 1, self.offsets, np.int64)
        max_distance = 1 - threshold
        prefix_lengths = sizes * max_distance.numerator // max_distance.denominator + 1

        prefixes, bitmaps, shingle_bytes = ([None] * len(sizes) for _ in range(3))
        candidate_rows = np.flatnonzero(n_unique < np.minimum(prefix_lengths, sizes))
        for row in {digests[row]: row for row in reversed(candidate_rows)}.values():
            span = slice(self.offsets[row], self.offsets[row + 1])
            doc_shingles = shingles[span]
            freq_order = doc_freqs[span].argsort(kind="stable")
            prefixes[row] = doc_shingles[
                freq_order[n_unique[row] : prefix_lengths[row]]
            ].view(np.int64)
            bitmaps[row], shingle_bytes[row] = (
                build_bitmap_signature(doc_shingles),
                doc_shingles.tobytes(),
            )
        return {
            "n_shingles": pa.array(sizes),
            "n_shared": pa.array(sizes - n_unique),
            "digest": pa.array(digests, pa.binary()),
            "rarest": pa.array(prefixes, pa.list_(pa.int64())),
            "bitmap": pa.array(bitmaps, pa.binary()),
            "shingles": pa.array(shingle_bytes, pa.binary()),
        }
