"""Exact self-join of documents on the Jaccard similarity of their word shingles.

This is a prefix-filter join that uses set relations to skip work (Wang et al., "Leveraging set
relations in exact set similarity join", VLDB 2017):

1. Identical sets are deduplicated before the join. A set with more unique shingles than the
   threshold allows cannot have a match and is not indexed.
2. The remaining sets sort their shingles by ascending frequency, and their prefixes go into an inverted index.
3. A set that is similar to the head of its longest posting list is assigned to that *anchor* and
   represented as a delta from it. The resulting *family* of near-duplicates is indexed as one entry.
4. Index-level skipping: each posting list is split into blocks by set size and sorted by position. A probe
   skips each block whose first entry fails the position filter, and the tail of the other blocks.
5. Answer-level skipping: only anchors are compared in full. Results for the other family members
   are derived from that comparison and their small deltas.

Before the shingles of two anchors are fetched, bitmaps of about one bit per shingle give a lower bound on
their distance (Sandes et al., "Bitmap filter", 2020), which prunes most pairs that only share a passage.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fleetgauge.llm.documents import (
    DOC_KEY_COLUMNS,
    with_doc_key,
    map_texts,
    select_rows,
    prefilter_documents,
)
from fleetgauge.llm.storage import keeps_only_result, materialize
from fleetgauge.plans.components import connected_components
from fleetgauge.plans.shaping import with_columns_no_pushdown

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Target number of posting list entries per block, and of family members per join key.
_BLOCK_ENTRIES = 256
# Longer posting lists are probed in parts of this many blocks, each with its own join key.
_BLOCKS_PER_PART = 8


@dataclass(frozen=True)
class _Threshold:
    """Integer predicates for a similarity threshold of ``p / q``. ``size_sum`` is the sum of two set sizes."""

    p: int
    q: int

    @classmethod
    def of(cls, similarity: float) -> "_Threshold":
        if not 0 < similarity <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {similarity}"
            )
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def any_partner(self, overlap: Column, size: Column) -> Column:
        return self.q * overlap >= self.p * size

    def by_overlap(self, overlap: Column, size_sum: Column) -> Column:
        return (self.p + self.q) * overlap >= self.p * size_sum

    def by_distance(self, distance: Column, size_sum: Column) -> Column:
        """Check the threshold given ``distance``, the size of the symmetric difference."""
        return (self.p + self.q) * distance <= (self.q - self.p) * size_sum


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles, ignoring ASCII case.

    A text with fewer than ``width`` words forms a single shingle.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = (
            shingles * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
        )
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance of two bitmaps is a lower bound on the size of their sets' symmetric difference.
    The length is a power of two, so a longer bitmap can be XOR-folded to the length of a shorter one.
    """
    n_bits = max(128, 1 << len(shingles).bit_length())
    flip_counts = np.bincount(
        (shingles >> np.uint64(16)).astype(np.int64) % n_bits, minlength=n_bits
    )
    return np.packbits(flip_counts & 1).view(np.int64)


@keeps_only_result
def similar_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles``, ``component_id`` and ``is_first`` for each row of ``docs``.

    Two documents match if their similarity is at least ``threshold``. ``component_id`` is the smallest
    id in the document's connected component, and ``is_first`` marks the document with that id. One edge
    is enough to connect two families, so the cost is linear in the size of a near-duplicate group.

    Null texts and texts without words have no shingles and match nothing. Long texts are not truncated.
    Rows with the same id but different texts are separate documents, duplicate rows get identical
    results, and null ids sort last. Empty input returns no rows.
    """
    join = _SetSimilarityJoin(docs, width, _Threshold.of(threshold))
    anchor_pairs = materialize(
        join.compare_anchors(join.plausible(join.candidates()), all_gaps=False)
    )
    edges = (
        anchor_pairs.filter("links")
        .select("a", "b")
        .union(join.derive_links(anchor_pairs.filter("NOT links")).select("a", "b"))
        .union(join.members.select("set_id", "anchor"))
    )
    components = connected_components(edges).withColumnRenamed("vertex", "set_id")
    clustered = materialize(
        components.join(join.sets.select("set_id", "set_key", "first"), "set_id")
    )
    leaders = clustered.groupBy("component").agg(F.min("first").alias("leader"))
    set_leaders = join.distinct.join(
        clustered.join(leaders, "component").select("set_key", "leader"),
        "set_key",
        "left",
    )
    set_leaders = materialize(
        set_leaders.select("set_key", F.coalesce("leader", "first").alias("leader"))
    )
    rows = join.rows.join(set_leaders, "set_key", "left")
    leader = F.coalesce("leader", _dedup_sort_key())
    return rows.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        leader["doc_id"].alias("component_id"),
        (leader == _dedup_sort_key()).alias("is_first"),
        "text_hash",
    )


@keeps_only_result
def similar_pairs(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Return every matching pair of distinct shingle sets as ``doc_a``, ``doc_b`` and ``similarity``.

    Each set is identified by its smallest document id. The output is quadratic in the size of a
    near-duplicate group, which ``similar_groups`` avoids. Edge cases are handled as in ``similar_groups``.
    """
    join = _SetSimilarityJoin(docs, width, _Threshold.of(threshold))
    self_pairs = join.families.filter("n_members > 1").selectExpr(
        "anchor AS a", "anchor AS b"
    )
    anchor_pairs = join.compare_anchors(
        join.plausible(join.candidates().union(self_pairs)), all_gaps=True
    )
    matches = join.derive_links(anchor_pairs).filter("a <> b OR set_a < set_b")
    for side in "ab":
        matches = matches.join(
            join.sets.selectExpr(f"set_id AS set_{side}", f"first AS first_{side}"),
            f"set_{side}",
        )
    return matches.selectExpr(
        "least(first_a, first_b).doc_id AS doc_a",
        "greatest(first_a, first_b).doc_id AS doc_b",
        "(sizes - distance) / (sizes + distance) AS similarity",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, for the first document of each ``similar_groups`` cluster."""
    return select_rows(docs, similar_groups(docs, width, threshold).filter("is_first"))


def _dedup_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), *DOC_KEY_COLUMNS)


def _symmetric_difference(left: str, right: str) -> Column:
    return F.concat(F.array_except(left, right), F.array_except(right, left))


def _n_blocks() -> Column:
    return F.ceil(F.count("*") / _BLOCK_ENTRIES).alias("n_blocks")


class _SetSimilarityJoin:
    """Similarity index of a corpus, materialized as tables in the shared directory.

    Aggregates are materialized before they are joined, because Spark only splits skewed keys in joins of plain tables.
    """

    def __init__(self, docs: DataFrame, width: int, threshold: _Threshold):
        self.test = threshold
        self.rows = materialize(self._scan(docs, width))
        self.distinct = materialize(
            self.rows.filter("size > 0")
            .groupBy("set_key", "size")
            .agg(F.min(_dedup_sort_key()).alias("first"))
        )
        candidate_keys = self._not_alone()
        self.sets = materialize(
            self._load_sets(
                select_rows(prefilter_documents(docs, candidate_keys), candidate_keys),
                width,
            )
        )
        self.postings = materialize(self._post_prefixes())
        self.members = materialize(self._follow_anchors())
        self.families = materialize(
            self.members.groupBy("anchor").agg(
                F.count("*").alias("n_members"),
                F.max(F.size("delta")).cast("long").alias("radius"),
                F.max("size").alias("largest"),
                _n_blocks(),
            )
        )

    def _scan(self, docs: DataFrame, width: int) -> DataFrame:
        """Return each row's set key, set size and a sample of its shingles: those with a hash below a cutoff.

        The sampling rate is twice the fraction by which two matching sets may differ. If more than half
        of a text's shingles are unique to it, the sample then has enough of them to prove it has no match.
        """
        hash_cutoff = np.uint64(
            min(2**64 - 1, 2**65 * (self.test.q - self.test.p) // self.test.q)
        )

        def sketch_text(text: bytes) -> tuple:
            shingles = hash_shingles(text, width)
            return (
                xxh3_128_digest(shingles),
                len(shingles),
                shingles[: shingles.searchsorted(hash_cutoff)].view(np.int64),
            )

        return map_texts(
            with_doc_key(docs),
            sketch_text,
            "set_key BINARY, size BIGINT, low_shingles ARRAY<BIGINT>",
        )

    def _not_alone(self) -> DataFrame:
        """Return one document key per set, excluding sets proven to have too many unique shingles to match."""
        owner = F.xxhash64("set_key").alias("owner")
        unique_counts = (
            self.rows.select(owner, F.explode("low_shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
            .filter("owner = last_owner")
            .groupBy("owner")
            .agg(F.count("*").alias("n_own"))
        )
        sets = (
            self.distinct.select("*", owner)
            .join(unique_counts, "owner", "left")
            .fillna(0, ["n_own"])
        )
        has_hash_collision = F.count("*").over(Window.partitionBy("owner")) > 1
        may_match = has_hash_collision | self.test.any_partner(
            F.col("size") - F.col("n_own"), F.col("size")
        )
        return materialize(
            sets.withColumn("may_link", may_match).filter("may_link").select("first.*")
        )

    @staticmethod
    def _load_sets(docs: DataFrame, width: int) -> DataFrame:
        def build_shingle_set(text: bytes) -> tuple:
            shingles = hash_shingles(text, width)
            return (
                xxh3_128_digest(shingles),
                len(shingles),
                shingles.view(np.int64),
                parity_bitmap(shingles),
            )

        schema = (
            "set_key BINARY, size BIGINT, shingles ARRAY<BIGINT>, bitmap ARRAY<BIGINT>"
        )
        sets = map_texts(with_doc_key(docs), build_shingle_set, schema)
        sets_with_ids = sets.withColumns(
            {"set_id": F.monotonically_increasing_id(), "first": _dedup_sort_key()}
        )
        return sets_with_ids.drop(*DOC_KEY_COLUMNS)

    def _post_prefixes(self) -> DataFrame:
        """Return a posting for each prefix shingle that occurs in more than one set.

        ``rest`` is the length of the set's suffix starting at that shingle.
        """
        entries = self.sets.select(
            "set_id", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles = (
            entries.groupBy("shingle")
            .agg(F.count("*").alias("frequency"))
            .filter("frequency > 1")
        )
        suffix_window = Window.partitionBy("set_id").orderBy(
            F.desc("frequency"), F.desc("shingle")
        )
        with_frequency = entries.join(materialize(shared_shingles), "shingle")
        ranked = with_frequency.withColumn(
            "rest", F.row_number().over(suffix_window).cast("long")
        )
        return ranked.filter(self.test.any_partner(F.col("rest"), F.col("size"))).drop(
            "frequency"
        )

    def _follow_anchors(self) -> DataFrame:
        """Assign each set an ``anchor`` and compute the ``delta`` between them. Anchors are assigned to themselves."""
        banded = self.postings.withColumn("band", F.floor(8 * F.log("size")))
        # The set in which the shingle comes earliest has the fewest rarer shingles, so it is the most representative.
        list_heads = banded.groupBy("shingle", "band").agg(
            F.count("*").alias("length"),
            F.expr("min(struct(size - rest, set_id)).set_id AS anchor"),
        )
        assignments = materialize(
            banded.join(materialize(list_heads), ["shingle", "band"])
            .groupBy("set_id")
            .agg(F.expr("max(struct(length, anchor)).anchor AS anchor"))
        )
        anchors = self.sets.selectExpr(
            "set_id AS anchor", "size AS anchor_size", "shingles AS anchor_shingles"
        )
        anchored_sets = (
            assignments.join(
                assignments.selectExpr("anchor AS set_id").distinct(), "set_id", "anti"
            )
            .join(self.sets, "set_id")
            .join(anchors, "anchor")
            .withColumn("delta", _symmetric_difference("shingles", "anchor_shingles"))
            .filter(
                self.test.by_distance(
                    F.size("delta").cast("long"), F.col("size") + F.col("anchor_size")
                )
            )
            .select("set_id", "anchor", "delta")
        )
        members = self.sets.select("set_id", "size").join(
            anchored_sets, "set_id", "left"
        )
        return members.selectExpr(
            "set_id",
            "size",
            "coalesce(anchor, set_id) AS anchor",
            "coalesce(delta, array()) AS delta",
        )

    def candidates(self) -> DataFrame:
        """Return the anchor pairs (``a``, ``b``) whose families may contain a match."""
        family_postings = materialize(
            self.postings.join(self.members.select("set_id", "anchor"), "set_id")
            .groupBy("shingle", "size", "anchor")
            .agg(F.max("rest").alias("rest"))
        )
        # Sets only probe for matches of equal or smaller size, so indexing a shorter prefix is enough.
        indexed = family_postings.filter(
            self.test.by_overlap(F.col("rest"), 2 * F.col("size"))
        )
        n_parts = F.ceil(
            F.sum("length").over(Window.partitionBy("shingle"))
            / (_BLOCK_ENTRIES * _BLOCKS_PER_PART)
        )
        list_lengths = indexed.groupBy("shingle", "size").agg(
            _n_blocks(), F.count("*").alias("length")
        )
        layout = materialize(list_lengths.withColumn("n_parts", n_parts))
        blocks = materialize(
            indexed.join(layout, ["shingle", "size"])
            .groupBy(
                "shingle",
                "size",
                "n_parts",
                F.pmod(F.xxhash64("anchor"), "n_blocks").alias("block"),
            )
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("rest", "anchor")), asc=False
                ).alias("entries")
            )
            .selectExpr(
                "shingle",
                "1 + (size + block) % n_parts AS part",
                "size AS block_size",
                "entries",
            )
        )
        parts = materialize(blocks.select("shingle", "part").distinct())

        def passes_position_filter(entry: Column) -> Column:
            return self.test.by_overlap(
                F.least("rest", entry["rest"]), F.col("size") + F.col("block_size")
            )

        probed = family_postings.join(parts, "shingle").join(
            blocks, ["shingle", "part"]
        )
        probed = probed.filter("block_size <= size").filter(
            passes_position_filter(F.col("entries")[0])
        )
        hits = F.filter(
            "entries",
            lambda entry: passes_position_filter(entry)
            & (entry["anchor"] != F.col("anchor")),
        )
        pairs = probed.select("anchor", F.explode(hits["anchor"]).alias("other"))
        return pairs.selectExpr(
            "least(anchor, other) AS a", "greatest(anchor, other) AS b"
        ).distinct()

    def plausible(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs that pass the bitmap filter, adding their families' summed ``radii`` and ``largest``."""
        summaries = materialize(
            self.families.join(
                self.sets.selectExpr("set_id AS anchor", "bitmap"), "anchor"
            )
        )
        for side in "ab":
            pairs = pairs.join(
                summaries.select(
                    F.col("anchor").alias(side), F.struct("*").alias(f"of_{side}")
                ),
                side,
            )
        pair_bitmaps = pairs.selectExpr(
            "a",
            "b",
            "of_a.radius + of_b.radius AS radii",
            "of_a.largest + of_b.largest AS largest",
            "least(size(of_a.bitmap), size(of_b.bitmap)) AS n_words",
            "explode(array(concat(of_a.bitmap, of_b.bitmap))) AS words",
        )
        xor_sql = "aggregate(sequence(at, size(words) - 1, n_words), 0L, (bits, other) -> bits ^ words[other])"
        hamming_distance = F.expr(
            f"aggregate(sequence(0, n_words - 1), 0L, (total, at) -> total + bit_count({xor_sql}))"
        )
        return pair_bitmaps.filter(self._may_hold_link(hamming_distance)).drop(
            "n_words", "words"
        )

    def compare_anchors(self, pairs: DataFrame, all_gaps: bool) -> DataFrame:
        """Compare anchors exactly and keep the pairs whose families may still contain a match.

        ``links`` is true if the anchors themselves match. ``gap`` is the symmetric difference of their
        shingles, and is null for matching anchors unless ``all_gaps`` is set.
        """
        for side in "ab":
            pairs = pairs.join(
                self.sets.selectExpr(
                    f"set_id AS {side}", f"shingles AS shingles_{side}"
                ),
                side,
            )
        compared = with_columns_no_pushdown(
            pairs, gap=_symmetric_difference("shingles_a", "shingles_b")
        )
        distance = F.size("gap").cast("long")
        is_match = self.test.by_distance(
            distance, F.size("shingles_a").cast("long") + F.size("shingles_b")
        )
        gap = F.col("gap") if all_gaps else F.when(~is_match, F.col("gap"))
        return compared.filter(self._may_hold_link(distance)).select(
            "a", "b", is_match.alias("links"), gap.alias("gap")
        )

    def _may_hold_link(self, distance: Column) -> Column:
        return self.test.by_distance(distance - F.col("radii"), F.col("largest"))

    def derive_links(self, anchor_pairs: DataFrame) -> DataFrame:
        """Derive the matches between members of two families from the ``gap`` between their anchors.

        Symmetric differences compose: for two members it is ``delta_a XOR gap XOR delta_b``. Each step
        prunes pairs using the triangle inequality. The smaller family is expanded first, and the larger
        one is joined block by block.
        """
        for side in "ab":
            anchor_pairs = anchor_pairs.join(
                self.families.select(
                    F.col("anchor").alias(side), F.struct("*").alias(f"of_{side}")
                ),
                side,
            )
        swap = "of_a.n_members > of_b.n_members"
        pairs = anchor_pairs.selectExpr(
            "gap", f"if({swap}, of_b, of_a) AS near", f"if({swap}, of_a, of_b) AS far"
        ).filter(
            self.test.by_distance(
                F.expr("size(gap) - near.radius - far.radius"),
                F.expr("near.largest + far.largest"),
            )
        )
        members_a = self.members.selectExpr(
            "anchor AS a", "set_id AS set_a", "size AS size_a", "delta AS delta_a"
        )
        probes = (
            pairs.join(members_a, F.col("near.anchor") == F.col("a"))
            .withColumn("gap", _symmetric_difference("gap", "delta_a"))
            .filter(
                self.test.by_distance(
                    F.expr("size(gap) - far.radius"), F.expr("size_a + far.largest")
                )
            )
            .selectExpr(
                "a",
                "set_a",
                "size_a",
                "gap",
                "far.anchor AS b",
                "explode(sequence(1, far.n_blocks)) AS block",
            )
        )
        members_b = self.members.join(self.families, "anchor").selectExpr(
            "anchor AS b",
            "1 + pmod(xxhash64(set_id), n_blocks) AS block",
            "set_id AS set_b",
            "size",
            "delta",
        )
        distance_sql = "CAST(size(gap) + size(delta) - 2 * size(array_intersect(gap, delta)) AS BIGINT) AS distance"
        member_pairs = probes.join(members_b, ["b", "block"])
        member_pairs = member_pairs.selectExpr(
            "a", "b", "set_a", "set_b", "size_a + size AS sizes", distance_sql
        )
        return member_pairs.filter(
            self.test.by_distance(F.col("distance"), F.col("sizes"))
        )
