"""Exact Jaccard similarity self-join on word shingles, with near-duplicate clustering.

1. Deduplicate identical sets and prune sets that cannot reach the threshold with any other.
2. Build candidate *groups* of sets in the same size band that share one of their rarest shingles.
   Shingles with the same minimum node id share a group, so that near-duplicates are compared once
   rather than once per shingle.
3. Split groups into tiles, bound each overlap with bitmaps, then verify it with sorted arrays.

To find connected components, a first pass assigns each set to just two tiles, which connects even
a huge near-duplicate cluster at linear cost. The second pass skips only pairs that are already
connected or provably below the threshold. No candidate is ever dropped.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelstats.functions.columns import record
from reelstats.llm.jaccard_tiles import (
    CHUNK_SETS,
    chunks_needed,
    compare,
    meets_jaccard_threshold,
)
from reelstats.llm.shingle_sets import build_shingle_sets
from reelstats.llm.tables import document_key
from reelstats.operators.components import connected_components
from reelstats.operators.joins import join_lookup
from reelstats.workspace import enable_bucketed_joins, enable_shuffle_cleanup, stage

# Sets per chunk in the first pass, where small chunks connect a cluster as well as large ones.
_TRIAL_SETS = 32


@dataclass(frozen=True)
class JaccardJoin:
    """A self-join linking documents whose shingle sets meet a Jaccard similarity threshold.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle
    produces a single shingle of all its words. Null texts and texts without words have an empty set
    and match nothing. Every row is a separate document, even with a null or duplicate id. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """

    sets: DataFrame
    classes: DataFrame
    members: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
    ) -> "JaccardJoin":
        """Materialize the shingle sets, equivalence classes and candidate groups of ``docs``."""
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {threshold}"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        with enable_shuffle_cleanup(docs.sparkSession):
            sets = build_shingle_sets(docs, shingle_words, exact_threshold)
            # A set without a bitmap has unique shingles, or duplicates a set that has a bitmap.
            candidates = sets.where(col("bitmap").isNotNull())
            classes = stage(
                candidates.groupBy("digest").agg(F.min("node").alias("node"))
            )
            members = stage(
                _build_candidate_groups(
                    candidates.join(classes, "node", "semi"), exact_threshold
                )
            )
        return cls(sets, classes, members, exact_threshold)

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, text_hash`` and ``is_first`` for every row.

        ``component_id`` is the smallest id in the document's connected component. ``is_first`` is
        true for exactly one row per component: the one with the smallest id, then smallest hash.
        """
        spark = self.sets.sparkSession
        with enable_shuffle_cleanup(spark), enable_bucketed_joins(spark):
            roots = _find_component_roots(
                self._compare(_assign_sampled_tiles(self.members), every_link=False)
            )
            labelled = stage(_with_component(self.members, roots))
            missed_links = stage(
                self._compare(_assign_exhaustive_tiles(labelled), every_link=False)
            )
            if not missed_links.isEmpty():
                roots = _find_component_roots(
                    missed_links.select("node", "other").union(roots)
                )
        digest_components = _with_component(self.classes, roots).select(
            "digest", "component"
        )
        documents = self.sets.select(
            "doc_id", "text_hash", "n_shingles", "digest", "node"
        )
        labelled = join_lookup(documents, digest_components, ["digest"], "left").drop(
            "digest"
        )
        labelled = stage(
            labelled.withColumn("component", coalesce("component", "node"))
        )

        sort_key = struct(col("doc_id").isNull(), "doc_id", "text_hash", "node")
        representatives = labelled.groupBy("component").agg(
            F.min(sort_key).alias("first")
        )
        return join_lookup(labelled, representatives, ["component"]).select(
            "doc_id",
            "n_shingles",
            col("first.doc_id").alias("component_id"),
            "text_hash",
            (col("first.node") == col("node")).alias("is_first"),
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the smallest id with an identical set."""
        documents = self.sets.select("doc_id", "digest")
        classified = join_lookup(
            documents, self._class_ids().drop("node"), ["digest"], "left"
        )
        return classified.select(
            "doc_id", coalesce("class_id", "doc_id").alias("class_id")
        )

    def links(self) -> DataFrame:
        """Return ``class_id, other_class_id, similarity`` once per linked pair of distinct sets.

        A near-duplicate cluster has quadratically many links; :meth:`components` avoids this cost.
        """
        singletons = self.members.withColumn("component", col("node"))
        matches = self._compare(_assign_exhaustive_tiles(singletons), every_link=True)
        endpoints = least("node", "other").alias("node"), greatest(
            "node", "other"
        ).alias("other")
        class_ids = self._class_ids().select("node", "class_id")
        edges = (
            matches.select(*endpoints, "similarity").distinct().join(class_ids, "node")
        )
        return edges.join(class_ids.toDF("other", "other_id"), "other").select(
            least("class_id", "other_id").alias("class_id"),
            greatest("class_id", "other_id").alias("other_class_id"),
            "similarity",
        )

    def _class_ids(self) -> DataFrame:
        min_doc_ids = self.sets.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        return self.classes.join(min_doc_ids, "digest")

    def _compare(self, tile_assignments: DataFrame, every_link: bool) -> DataFrame:
        candidates = self.sets.where(col("bitmap").isNotNull())
        return compare(tile_assignments, candidates, self.threshold, every_link)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each :class:`JaccardJoin` component, preserving all columns.

    Rows with the same id and text are also deduplicated.
    """
    representatives = (
        JaccardJoin.of(docs, shingle_words, threshold).components().where("is_first")
    )
    keys = stage(representatives.select(struct("doc_id", "text_hash").alias("key")))
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(keys, "key", "semi").dropDuplicates(["key"]).select("row.*")


def _size_band(size: Column) -> Column:
    return floor(log(size) / math.log(1.5))


def _build_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to candidate groups, returning ``group, node, n_shingles, leads``.

    Any two linked sets share a group in which at least one is a leader (``leads`` is true).

    Each set is added to every size band that could hold a match no larger than itself. Two sets can
    only overlap from their first common shingle onwards (positional filtering, Xiao et al., 2008).
    A set is a leader if its remaining shingles are enough to match a set of its own size, which
    always holds for the smaller set of a linked pair.
    """
    size = col("n_shingles")

    def can_meet_threshold(other_size: Column) -> Column:
        return meets_jaccard_threshold(
            col("n_shared") - col("place"), size + other_size, threshold
        )

    min_match_size = greatest(floor(size * float(threshold)), lit(1))
    banded = sets.withColumn(
        "band", explode(sequence(_size_band(min_match_size), _size_band(size)))
    )
    postings = banded.select(
        "node", size, "n_shared", "band", posexplode("rarest").alias("place", "shingle")
    )
    shared_shingles = (
        postings.groupBy("band", "shingle")
        .agg(
            F.min("node").alias("lowest"),
            F.min(when(can_meet_threshold(size), size)).alias("smallest_leader"),
            count("*").alias("n_sets"),
        )
        .where((col("n_sets") > 1) & col("smallest_leader").isNotNull())
    )
    # A hash collision merges two groups, which adds comparisons but loses no matches.
    return (
        join_lookup(postings, shared_shingles, ["band", "shingle"])
        .where(can_meet_threshold(col("smallest_leader")))
        .groupBy(xxhash64("lowest", "band").alias("group"), "node", size)
        .agg(bool_or(can_meet_threshold(size)).alias("leads"))
    )


def _assign_sampled_tiles(members: DataFrame) -> DataFrame:
    """Assign each set to two random chunks: one in its largest group and one in a random group."""
    group_sizes = members.groupBy("group").agg(count("*").alias("crowd"))
    largest_group = F.max(struct("crowd", "group"))["group"]
    random_group = min_by("group", xxhash64("node", "group"))
    samples = stage(
        join_lookup(members, group_sizes, ["group"])
        .groupBy("node", "n_shingles")
        .agg(array(largest_group, random_group).alias("groups"))
        .select("node", "n_shingles", posexplode("groups").alias("pick", "group"))
    )
    scaled_set_count = count("*") * CHUNK_SETS / _TRIAL_SETS
    n_chunks = chunks_needed(scaled_set_count, F.sum("n_shingles")).alias("n_chunks")
    chunk = pmod(xxhash64("node", "pick"), col("n_chunks"))
    return (
        join_lookup(samples, samples.groupBy("group").agg(n_chunks), ["group"])
        .select(
            "group", "node", *(chunk.alias(name) for name in ("chunk", "low", "high"))
        )
        .distinct()
        .withColumn("component", col("node"))
    )


def _assign_exhaustive_tiles(members: DataFrame) -> DataFrame:
    """Assign sets to tiles so that each eligible pair in a group is compared once.

    A pair is eligible if it includes a leader and spans two components. Two subsets therefore need
    no internal comparisons, and get dedicated chunks if they are large: the group's largest
    component (the *core*) and the non-leaders outside it (the *followers*). Chunks are numbered
    first for the remaining sets (the *rest*), then for the followers, then for the core.
    """
    n_rest, n_followers, n_core = map(col, ("n_rest", "n_followers", "n_core"))
    dedicated_range = (
        when(
            col("component") == col("core"),
            record(first=n_rest + n_followers, size=n_core),
        )
        .when(~col("leads") & (n_followers > 0), record(first=n_rest, size=n_followers))
        .otherwise(record(first=0, size=0))
    )
    first_chunk = col("crowd.first")
    n_dedicated = col("crowd.size")
    chunk = first_chunk + pmod(
        xxhash64("node"), when(n_dedicated > 0, n_dedicated).otherwise(n_rest)
    )
    pair_indices = explode(
        sequence(lit(0), n_rest + n_followers + n_core - n_dedicated - 1)
    )
    other_chunk = col("meeting") + when(
        col("meeting") >= first_chunk, n_dedicated
    ).otherwise(0)
    return (
        join_lookup(members, _plan_chunk_layouts(members), ["group"])
        .withColumn("crowd", dedicated_range)
        .withColumns({"chunk": chunk, "meeting": pair_indices})
        .withColumns(
            {"low": least("chunk", other_chunk), "high": greatest("chunk", other_chunk)}
        )
    )


def _plan_chunk_layouts(members: DataFrame) -> DataFrame:
    """Return the ``core`` and per-subset chunk counts for each group with multiple components."""

    def count_where(condition: Column) -> Column:
        shingle_count = when(condition, col("n_shingles")).otherwise(0)
        return record(sets=count_if(condition), shingles=F.sum(shingle_count))

    def sum_counts(name: str) -> Column:
        return record(**{x: F.sum(f"{name}.{x}") for x in ("sets", "shingles")})

    def subtract_counts(total: Column, subset: Column) -> Column:
        return record(
            **{x: total[x] - coalesce(subset[x], lit(0)) for x in ("sets", "shingles")}
        )

    def count_chunks(counts: Column) -> Column:
        return coalesce(chunks_needed(counts["sets"], counts["shingles"]), lit(0))

    components = members.groupBy("group", "component").agg(
        count_where(lit(True)).alias("everyone"),
        count_where(~col("leads")).alias("followers"),
    )
    largest_component = F.max(struct("everyone", "followers", "component"))
    min_subset_size = CHUNK_SETS // 8
    groups = components.groupBy("group").agg(
        when(
            largest_component["everyone"]["sets"] > min_subset_size, largest_component
        ).alias("core"),
        sum_counts("everyone").alias("everyone"),
        sum_counts("followers").alias("followers"),
        count("*").alias("n_components"),
    )
    non_core_followers = subtract_counts(col("followers"), col("core.followers"))
    followers = when(non_core_followers["sets"] > min_subset_size, non_core_followers)
    rest = subtract_counts(
        subtract_counts(col("everyone"), col("core.everyone")), followers
    )
    return groups.where(col("n_components") > 1).select(
        "group",
        col("core.component").alias("core"),
        count_chunks(rest).alias("n_rest"),
        count_chunks(followers).alias("n_followers"),
        count_chunks(col("core.everyone")).alias("n_core"),
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links, "node", "other")


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots, "node", "left")
    return joined.withColumn("component", coalesce("root", "node")).drop("root")
