"""An exact Jaccard self-join on word shingles, using prefix filtering under several global orders.

Two sets can only meet the similarity threshold if their prefixes overlap under any global ordering
of the shingles. Three orderings are used, and a pair is verified only if it passes all of them:

1. Ascending hash needs no statistics, so it runs first and prefilters the whole corpus: a set that
   shares too few prefix shingles with all other prefixes combined cannot have a match.
2. Ascending frequency, counted exactly over the remaining sets, generates the candidate pairs.
   Boilerplate sorts last in this ordering and so generates none.
3. Descending hash is checked, along with ascending hash, on each candidate pair.

Identical sets are deduplicated before the join. ``jaccard_links`` lists all matches between
distinct sets. Clustering avoids enumerating every near-duplicate pair: each set is first compared
with one leader per prefix shingle, and then only with sets in other connected components.
Shingles are compared by their 64-bit hashes, and whole sets by a 128-bit digest.
"""

import hashlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.arrays import Ragged
from starledger.llm.columns import (
    batch_udf,
    document_key,
    to_struct_array,
    with_struct_fields,
)
from starledger.llm.components import component_roots, replace_with_root
from starledger.llm.words import shingles, split_words
from starledger.operators.keys import first_per_key
from starledger.runtime import get_unused_column_name
from starledger.sources.scratch import Workspace

# The prefilter extends the minimum prefix length by the required overlap divided by this value.
# That many more prefix shingles must be shared, so a common line or two is not enough to pass.
_PREFILTER_EXTENSION = 12

# Each shingle's posting list is split into blocks of this size, which are joined independently.
_BLOCK_SETS = 512

# Size of each set's bitmap in 64-bit words. Every shingle toggles one bit.
_BITMAP_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words, and the minimum Jaccard similarity of a match in ``percent``."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's sorted, distinct shingle hashes, after ASCII lowercasing."""
        return shingles(
            split_words(pc.ascii_lower(texts)), self.width
        ).sorted_distinct()

    def least_overlap(self, size: str) -> Column:
        """Return the minimum number of shingles a set of this size must share with any match."""
        return F.expr(f"({self.percent} * {size} + 99) div 100")

    def suffices(self, overlap: Column, size: str, other_size: str) -> Column:
        """Check whether sets of these sizes meet the threshold with ``overlap`` shared shingles."""
        return (100 + self.percent) * overlap >= self.percent * (
            F.col(size) + F.col(other_size)
        )


class Links(NamedTuple):
    """The join result. Documents with identical sets form a class, identified by their smallest id.

    Attributes:
        members: one row per input row, with its ``doc_id``, ``n_shingles``, ``class_id`` and
            ``n_links``, the number of other rows it matches, including those in its own class.
        pairs: one row per matching pair of classes, ordered as ``class_a`` <= ``class_b``, with
            the exact shingle counts ``n_shared`` and ``n_union`` and their ratio, ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> Links:
    """Group documents with identical shingle sets into classes and find all matching class pairs.

    A text that is null or has no words forms a singleton class with no matches. Rows with duplicate
    ids are each compared by their own text, and a class with only null ids has a null ``class_id``.
    Many variants of one text produce many pairs; ``jaccard_components`` clusters them without
    enumerating the pairs.
    """
    texts = docs.select(document_key().alias("key"), "text")
    with Workspace(docs.sparkSession) as workspace:
        members, classes, prefiltered = _classify_and_prefilter(texts, similarity)
        sets = workspace.store(_build_shingle_sets(texts, prefiltered, similarity))
        postings = _build_prefix_postings(sets, similarity, workspace)
        singleton_postings = postings.withColumn("part", F.col("set_id"))
        candidates = _cross_component_pairs(
            singleton_postings, sets, similarity, workspace
        ).select("a", "b")
        links = workspace.store(_verified(candidates, sets, similarity, measured=True))

        row_counts = members.groupBy("digest").agg(F.count("*").alias("n_rows"))
        class_lookup = classes.selectExpr("digest", "set_id", "key.id AS class_id")
        class_lookup = workspace.store_narrow(class_lookup.join(row_counts, "digest"))
        class_stats = workspace.store_narrow(
            class_lookup.join(_link_counts(links, class_lookup), "set_id")
        )
        labeled_members = members.join(class_stats, "digest", "left").selectExpr(
            "key.id AS doc_id",
            "size AS n_shingles",
            "if(size > 0, class_id, key.id) AS class_id",
            "zeroifnull(n_links) AS n_links",
        )
        results = (labeled_members, _to_class_pairs(links, class_lookup))
        return Links(*(workspace.keep(workspace.store(table)) for table in results))


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster matching documents into connected components.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` in the component. A text shorter than the shingle width counts as one shingle. A text
    that is null or has no words matches nothing. Rows with duplicate ids are each compared by their
    own text. A row with a null id can match, but null is ignored when choosing the component id.
    """
    return _assign_components(docs, similarity).selectExpr(
        "key.id AS doc_id", "size AS n_shingles", "first_key.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row with the smallest id from each ``jaccard_components`` cluster."""
    key_col = get_unused_column_name(docs, "_key")
    first_keys = (
        _assign_components(docs, similarity)
        .where("key = first_key")
        .select(F.col("key").alias(key_col))
    )
    distinct_docs = first_per_key(
        docs.withColumn(key_col, document_key()), [key_col], key_col
    )
    return distinct_docs.join(first_keys, key_col, "left_semi").drop(key_col)


def _link_counts(links: DataFrame, classes: DataFrame) -> DataFrame:
    """Count ``n_links`` per ``set_id``: other rows in its class plus rows in matching classes."""
    class_sizes = classes.select("set_id", "n_rows")
    directed_edges = links.selectExpr("stack(2, a, b, b, a) AS (set_id, partner)")
    neighbor_sizes = directed_edges.join(
        class_sizes.toDF("partner", "n_rows"), "partner"
    ).drop("partner")
    return (
        class_sizes.union(neighbor_sizes)
        .groupBy("set_id")
        .agg((F.sum("n_rows") - 1).alias("n_links"))
    )


def _to_class_pairs(links: DataFrame, classes: DataFrame) -> DataFrame:
    """Convert matching set pairs and their shingle counts to the ``Links.pairs`` schema."""
    for side in "ab":
        links = links.join(
            classes.select("set_id", "class_id").toDF(side, f"id_{side}"), side
        )
    return links.withColumn("ids", F.sort_array(F.array("id_a", "id_b"))).selectExpr(
        "ids[0] class_a",
        "ids[1] class_b",
        "n_shared",
        "n_union",
        "n_shared / n_union AS jaccard",
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each input row's ``key``, its set ``size`` and its component's ``first_key``."""
    texts = docs.select(document_key().alias("key"), "text")
    with Workspace(docs.sparkSession) as workspace:
        store = workspace.store_narrow
        members, classes, prefiltered = _classify_and_prefilter(texts, similarity)
        sets = workspace.store(_build_shingle_sets(texts, prefiltered, similarity))
        postings = _build_prefix_postings(sets, similarity, workspace)

        leader_links = _verified(_leader_pairs(postings, similarity), sets, similarity)
        initial_roots = component_roots(leader_links, workspace)
        labeled_postings = store(
            replace_with_root(
                postings.withColumn("part", F.col("set_id")), "part", initial_roots
            )
        )
        cross_links = _verified(
            _cross_component_pairs(labeled_postings, sets, similarity, workspace),
            sets,
            similarity,
        )
        merged_roots = component_roots(
            cross_links.selectExpr("part_a a", "part_b b"), workspace
        )

        components = classes.selectExpr("digest", "key", "set_id AS part")
        components = store(
            replace_with_root(
                replace_with_root(components, "part", initial_roots),
                "part",
                merged_roots,
            )
        )
        first_key = F.min_by("key", F.struct(F.isnull("key.id"), "key")).alias(
            "first_key"
        )
        component_lookup = components.drop("key").join(
            store(components.groupBy("part").agg(first_key)), "part"
        )
        assignments = members.join(component_lookup, "digest", "left").selectExpr(
            "key", "size", "coalesce(first_key, key) AS first_key"
        )
        return workspace.keep(store(assignments))


def _classify_and_prefilter(
    texts: DataFrame, similarity: SimilarityConfig
) -> list[DataFrame]:
    """Return three narrow tables: all rows, one row per distinct set, and the prefiltered sets."""
    with Workspace(texts.sparkSession) as workspace:
        sketches = workspace.store(_build_sketches(texts, similarity))
        members = workspace.store_narrow(sketches.drop("prefix"))
        distinct_sketches = first_per_key(
            sketches.where("size > 0"), ["digest"], F.isnull("key.id"), "key"
        )
        prefixes = workspace.store(
            distinct_sketches.withColumn("set_id", F.monotonically_increasing_id())
        )
        workspace.release(sketches)
        classes = workspace.store_narrow(prefixes.drop("prefix"))
        prefiltered = workspace.store_narrow(_prefilter_sets(prefixes, similarity))
        return [workspace.keep(table) for table in (members, classes, prefiltered)]


def _build_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the ``size``, ``digest`` and prefilter ``prefix`` of each text's shingle set."""

    def compute_sketches(batch: pa.Array) -> pa.Array:
        sets = similarity.sets(batch)
        sizes = sets.lengths
        min_overlaps = (similarity.percent * sizes + 99) // 100
        prefix_lengths = np.minimum(
            sizes, sizes - min_overlaps + 1 + (min_overlaps - 1) // _PREFILTER_EXTENSION
        )
        digests = [
            hashlib.sha256(sets.row(row)).digest()[:16] for row in range(len(sizes))
        ]
        return to_struct_array(
            size=sizes, digest=digests, prefix=sets.heads(prefix_lengths).to_lists()
        )

    sketch_udf = batch_udf(
        compute_sketches, "size long, digest binary, prefix array<long>"
    )
    return texts.select("key", sketch_udf("text").alias("sketch")).select(
        "key", "sketch.*"
    )


def _prefilter_sets(classes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Filter out sets with too many shingles unique to their own prefix to have a match.

    Counting unique rather than shared shingles is a plain aggregation with no hot-key skew.
    """
    unique_counts = (
        classes.select("set_id", F.explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.count("*").alias("n_sets"))
        .where("n_sets = 1")
        .groupBy("set_id")
        .count()
    )
    max_overlap = F.col("size") - F.zeroifnull("count")
    set_stats = classes.select("set_id", "key", "size").join(
        unique_counts, "set_id", "left"
    )
    return set_stats.where(max_overlap >= similarity.least_overlap("size")).drop(
        "count"
    )


def _build_shingle_sets(
    texts: DataFrame, selected_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the ``shingles`` and ``bitmap`` of each selected set."""

    def compute_shingle_sets(batch: pa.Array) -> pa.Array:
        sets = similarity.sets(batch)
        bitmaps = np.zeros((len(batch), _BITMAP_WORDS), np.int64)
        word_indices = (sets.values >> 6) % _BITMAP_WORDS
        np.bitwise_xor.at(bitmaps, (sets.owners, word_indices), 1 << (sets.values & 63))
        return to_struct_array(shingles=sets.to_lists(), bitmap=pa.array(list(bitmaps)))

    set_struct = batch_udf(
        compute_shingle_sets, "shingles array<long>, bitmap array<long>"
    )("text")
    selected_texts = first_per_key(texts, ["key"], "key").join(selected_sets, "key")
    return with_struct_fields(selected_texts, set_struct).drop("key", "text")


def _build_prefix_postings(
    sets: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Build an inverted index of shared prefix shingles, with one ``leader`` set per shingle.

    A posting's ``reach`` counts the set's shingles from this one onward in rarest-first order. It
    is an upper bound on the overlap with any set that shares no rarer shingle.
    """
    store = workspace.store_narrow
    occurrences = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = store(occurrences.groupBy("shingle").count().where("count > 1"))
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("count"), F.xxhash64("shingle")
    )
    postings = store(
        occurrences.join(frequencies, "shingle")
        .withColumn("reach", F.row_number().over(frequency_window).cast("long"))
        .where(F.col("reach") >= similarity.least_overlap("size"))
        .drop("count")
    )
    leader = F.expr("max(struct(reach / size AS share, set_id, size, reach))")
    shingle_stats = store(
        postings.groupBy("shingle")
        .agg(
            leader.alias("leader"),
            F.min("size").alias("least"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    can_match = similarity.suffices(F.col("reach"), "size", "least")
    return store(
        postings.join(shingle_stats, "shingle").where(can_match).drop("least", "n")
    )


def _leader_pairs(postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair sets with leaders, at most once per posting, to connect most near-duplicates."""
    can_match = similarity.suffices(
        F.least("reach", "leader.reach"), "size", "leader.size"
    )
    id_cols = ["set_id", "leader.set_id"]
    pairs = (
        postings.where(can_match)
        .select(F.least(*id_cols), F.greatest(*id_cols))
        .toDF("a", "b")
    )
    return pairs.where("a <> b").distinct()


def _cross_component_pairs(
    postings: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return all candidate pairs whose sets are in different connected components.

    In each posting list, only the sets outside the largest component probe for matches. In a large
    cluster, most of those are too heavily edited to have one. The Hamming distance between two
    bitmaps is a lower bound on the number of differing shingles, which prunes such pairs before
    they are materialized.
    """
    multi_component_shingles = workspace.store_narrow(
        postings.groupBy("shingle", "part")
        .count()
        .groupBy("shingle")
        .agg(
            F.max_by("part", "count").alias("largest"),
            F.ceil(F.sum("count") / _BLOCK_SETS).alias("n_blocks"),
            F.count("*").alias("n_parts"),
        )
        .where("n_parts > 1")
    )
    candidate_postings = postings.drop("leader").join(
        multi_component_shingles, "shingle"
    )
    bitmap_postings = workspace.store_narrow(
        candidate_postings.join(sets.select("set_id", "bitmap"), "set_id")
    )
    hamming_terms = [
        f"bit_count(get(x.bitmap, {n}) ^ get(y.bitmap, {n}))"
        for n in range(_BITMAP_WORDS)
    ]
    max_overlap = F.expr(
        f"shiftright(x.size + y.size - ({' + '.join(hamming_terms)}), 1)"
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    probes = bitmap_postings.where("part <> largest").withColumn("block", all_blocks)
    targets = bitmap_postings.withColumn(
        "block", F.pmod(F.xxhash64("set_id"), "n_blocks")
    )
    return (
        probes.alias("x")
        .join(targets.alias("y"), ["shingle", "block"])
        .where("y.part = y.largest OR x.part < y.part")
        .where(similarity.suffices(F.least("x.reach", "y.reach"), "x.size", "y.size"))
        .where(similarity.suffices(max_overlap, "x.size", "y.size"))
        .selectExpr(
            "sort_array(array(struct(x.set_id, x.part), struct(y.set_id, y.part))) ends"
        )
        .selectExpr("ends[0].set_id", "ends[1].set_id", "ends[0].part", "ends[1].part")
        .toDF("a", "b", "part_a", "part_b")
        .distinct()
    )


def _verified(
    pairs: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    *,
    measured: bool = False,
) -> DataFrame:
    """Return the pairs ``a``, ``b`` that pass both hash prefix filters and meet the threshold.

    If ``measured`` is true, add the intersection and union sizes as ``n_shared`` and ``n_union``.
    """
    percent = similarity.percent
    min_overlap_sql = (
        f"({percent} * (size_a + size_b) + {99 + percent}) div {100 + percent}"
    )
    prefix_lengths = {
        side: F.expr(f"int(greatest(1, size_{side} - {min_overlap_sql} + 1))")
        for side in "ab"
    }
    asc_prefixes = [
        F.slice(f"shingles_{side}", 1, length)
        for side, length in prefix_lengths.items()
    ]
    desc_prefixes = [
        F.slice(f"shingles_{side}", -length, length)
        for side, length in prefix_lengths.items()
    ]
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    is_match = F.when(
        F.arrays_overlap(*asc_prefixes) & F.arrays_overlap(*desc_prefixes),
        similarity.suffices(overlap, "size_a", "size_b"),
    )
    joined = pairs
    for side in "ab":
        joined = joined.join(
            sets.drop("bitmap").toDF(side, f"size_{side}", f"shingles_{side}"), side
        )
    union_size = F.col("size_a") + F.col("size_b") - overlap
    size_cols = (
        [overlap.alias("n_shared"), union_size.alias("n_union")] if measured else []
    )
    return joined.where(is_match).select(*pairs.columns, *size_cols)
