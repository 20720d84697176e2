"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Words are runs between ASCII white space, with A to Z lower-cased. Shingle frequencies are counted over all documents,
each set is indexed under its `prefix_signatures`, and sets that share one are verified. Equal sets are indexed once,
under their least `doc_id`. Texts are never shuffled, and shingles only for the candidates that are left after the size,
position and parity filters.

A text without words, or a null one, has an empty set and links with nothing. A similarity exactly at the threshold
links. Rows without an id are left out, rows that share one count once (the greatest text), other columns are ignored,
and no rows give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    bool_or,
    ceil,
    col,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
)

from watchmart.llm import prefix_signatures as prefixes
from watchmart.llm.arrays import to_list_array, mix64, lengths_to_offsets
from watchmart.llm.corpus import (
    prepare_texts,
    find_exact_duplicates,
    deduplicate_by_id,
    split_by_bitmap_filter,
    exclude_ids,
)
from watchmart.llm.prefix_signatures import SimilarityConfig, shingle_sets
from watchmart.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    slice_batches,
    sum_vectors,
)
from watchmart.operators.components import connected_components, relabel
from watchmart.operators.joins import lookup_join
from watchmart.workspace import materialize, materialized

# The documents under one signature are paired in tiles of about this many on each side.
TILE_DOCUMENTS = 256

_PROFILES_SCHEMA = "doc_id long, size long, hash_high long, hash_low long, parity binary, signature array<long>, lacking array<int>"


@dataclass(frozen=True)
class JaccardJoinResult:
    """The whole join, without spelling out the pairs among equal sets.

    `members` has each `doc_id`, its `n_shingles` and its `representative`, the least id with the same set. `links` has
    every linked pair of representatives `a < b`, with the sizes of their `intersection` and `union`.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Find every link. Their number is quadratic in a group of near copies; `near_duplicate_groups` avoids that."""
    index = _SignatureIndex(documents, similarity)
    everyone = index.postings.withColumn("label", col("doc_id"))
    links = index.verified(
        index.pairs_within_buckets(everyone, everyone, col("a.label") < col("b.label"))
    )
    return JaccardJoinResult(index.members(), links)


@materialized
def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """For each document: `doc_id`, `n_shingles`, and `component_id`, the least id that links lead to from it.

    The documents under a signature are first compared with one pivot only, which connects most of a group of near
    copies in linear work. Then the remaining pairs are compared, unless they are connected already. No link that would
    change a component is lost.
    """
    index = _SignatureIndex(documents, similarity)
    labels = _components(index.verified(index.pairs_with_pivots()))

    crowded = index.postings.filter("documents > 2 AND doc_id <> pivot.doc_id")
    labelled = crowded.withColumns(
        {"label": col("doc_id"), "pivot": col("pivot.doc_id")}
    )
    labelled = materialize(
        relabel(relabel(labelled, "label", labels), "pivot", labels), "labelled"
    )
    # Of two documents in different components, at least one is outside the pivot's.
    apart = (col("a.label") < col("b.label")) | (col("b.label") == col("b.pivot"))
    further = index.verified(
        index.pairs_within_buckets(labelled.filter("label <> pivot"), labelled, apart)
    )
    if not further.isEmpty():
        labels = _components(
            further.select("a", "b").union(labels.select("component", "node"))
        )

    least = labels.groupBy("component").agg(F.min("node").alias("least"))
    named = lookup_join(labels, least, ["component"]).select(
        "node", col("least").alias("component")
    )
    members = index.members().withColumnRenamed("representative", "component_id")
    return relabel(members, "component_id", materialize(named, "components"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep, with all its columns, the document with the least id of each of the `near_duplicate_groups`."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents,
        near_duplicate_groups(documents, similarity).filter("doc_id <> component_id"),
    )


class _SignatureIndex:
    """The stored profiles of all documents, and the `postings` of signatures that several distinct sets have."""

    def __init__(self, documents: DataFrame, similarity: SimilarityConfig) -> None:
        self._similarity = similarity
        self._texts = prepare_texts(documents)
        self._profiles = _build_profiles(self._texts, similarity)
        self._copies = find_exact_duplicates(self._profiles.filter("size > 0"))
        self.postings = _shared_postings(
            exclude_ids(self._profiles, self._copies), similarity
        )

    def members(self) -> DataFrame:
        joined = self._profiles.join(self._copies, "doc_id", "left")
        return joined.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(original, doc_id) AS representative",
        )

    def pairs_with_pivots(self) -> DataFrame:
        sides = self.postings.select(
            col("pivot").alias("a"), struct("lacking", "doc_id", "size").alias("b")
        )
        return self._within_reach(sides.filter("a.doc_id <> b.doc_id"))

    def pairs_within_buckets(
        self, left: DataFrame, right: DataFrame, wanted: Column
    ) -> DataFrame:
        """Pair postings under the same signature, tile by tile, so that no task gets a whole large bucket.

        Two postings of which neither is early are never paired, which spares the many fillings of one template.
        """
        is_early = _is_in_index_prefix(self._similarity)
        bucket = ["signature", "meets_all"]
        left = left.withColumn("meets_all", is_early)
        right = right.withColumn("meets_all", lit(True)).union(
            right.filter(is_early).select("*", lit(False))
        )
        members = left.select(*bucket, lit("a").alias("side")).union(
            right.select(*bucket, lit("b"))
        )
        counts = (
            ceil(count_if(col("side") == side) / TILE_DOCUMENTS).alias(f"{side}_tiles")
            for side in "ab"
        )
        tiles = materialize(
            members.groupBy(*bucket).agg(*counts).filter("a_tiles > 0 AND b_tiles > 0"),
            "tiles",
        )

        def tiled(postings: DataFrame, own: str, other: str) -> DataFrame:
            return lookup_join(postings, tiles, bucket).selectExpr(
                *bucket,
                f"pmod(xxhash64(doc_id), {own}_tiles) AS {own}_tile",
                f"explode(sequence(0L, {other}_tiles - 1)) AS {other}_tile",
                f"struct(doc_id, size, lacking, label, pivot) AS {own}",
            )

        sides = tiled(left, "a", "b").join(
            tiled(right, "b", "a"), [*bucket, "a_tile", "b_tile"]
        )
        return self._within_reach(sides.filter(wanted))

    @materialized
    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs that link. Their parity bits are compared first, and shingles only if those leave it open."""
        percent = self._similarity.percent
        width = self._similarity.shingle_words

        def screen(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                differences = map(
                    prefixes.least_difference,
                    *(batch[f"{side}_parity"].to_pylist() for side in "ab"),
                )
                allowed = (100 - percent) * (
                    batch["a_size"].to_numpy() + batch["b_size"].to_numpy()
                )
                may_link = (100 + percent) * np.fromiter(differences, int) <= allowed
                yield batch.select(["a", "b"]).filter(may_link).columns

        def shingle(batch: pa.RecordBatch) -> Columns:
            return batch["doc_id"], _to_list_column(
                list(shingle_sets(batch["text"], width)), np.int64
            )

        parities = self._profiles.select("doc_id", "size", "parity")
        open_pairs = materialize(pairs, "candidates")
        open_pairs = materialize(
            map_batches(
                _join_pair_details(open_pairs, parities), screen, "a long, b long"
            ),
            "open-pairs",
        )
        involved = split_by_bitmap_filter(
            self._texts, open_pairs.select(explode(array("a", "b")).alias("doc_id"))
        )[0]
        sets = materialize(
            map_texts(involved, shingle, "doc_id long, shingles array<long>"), "sets"
        )
        shared = size(array_intersect("a_shingles", "b_shingles")).cast("long")
        measured = _join_pair_details(open_pairs, sets).select(
            "a",
            "b",
            (size("a_shingles").cast("long") + size("b_shingles")).alias("sizes"),
            # As a generator, the intersection is not computed again for the filter.
            explode(array(shared)).alias("intersection"),
        )
        links = measured.select(
            "a",
            "b",
            "intersection",
            (col("sizes") - col("intersection")).alias("union"),
        )
        return links.filter(100 * col("intersection") >= percent * col("union"))

    def _within_reach(self, sides: DataFrame) -> DataFrame:
        """The distinct pairs that could link if this signature were the first that they share."""
        percent = self._similarity.percent
        most_overlap = F.least(
            *(col(f"{side}.size") - col(f"{side}.lacking") for side in "ab")
        )
        reachable = sides.filter(
            (100 + percent) * most_overlap >= percent * (col("a.size") + col("b.size"))
        )
        return reachable.select(
            col("a.doc_id").alias("a"), col("b.doc_id").alias("b")
        ).distinct()


def _compute_shingle_levels(
    texts: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    def count(counts: np.ndarray, batches: Batches) -> None:
        for batch in slice_batches(batches):
            tokens = np.concatenate(
                list(shingle_sets(batch["text"], similarity.shingle_words))
            )
            np.add.at(counts, prefixes.counter_index(tokens), np.float32(1))

    return prefixes.frequency_levels(
        sum_vectors(texts.select("text"), count, 1 << prefixes.COUNTER_BITS, np.float32)
    )


def _build_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    levels = texts.sparkSession.sparkContext.broadcast(
        _compute_shingle_levels(texts, similarity)
    )

    def describe(batch: pa.RecordBatch) -> Columns:
        sets = list(shingle_sets(batch["text"], similarity.shingle_words))
        keys, coverages = zip(
            *(
                prefixes.compute_signatures(tokens, levels.value, similarity)
                for tokens in sets
            )
        )
        digests = np.array(
            [(tokens.sum(), mix64(tokens).sum()) for tokens in sets]
        ).view(np.int64)
        described = (
            batch["doc_id"],
            list(map(len, sets)),
            *digests.T,
            list(map(prefixes.parity_bits, sets)),
        )
        return (
            *described,
            _to_list_column(keys, np.int64),
            _to_list_column(coverages, np.int32),
        )

    profiles = materialize(map_texts(texts, describe, _PROFILES_SCHEMA), "profiles")
    levels.destroy()
    return profiles


def _is_in_index_prefix(similarity: SimilarityConfig) -> Column:
    """The smaller set of a link has their first signature early enough to link even with a set of its own size."""
    return (100 + similarity.percent) * (
        col("size") - col("lacking")
    ) >= 2 * similarity.percent * col("size")


@materialized
def _shared_postings(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Each posting also tells how many `documents` have its signature, and which of them is the `pivot`.

    The pivot is the one with the least coverage before the signature: it has the fewest rare tokens of its own, and so
    is likely to be the text that the others were copied from.
    """
    postings = profiles.select(
        "doc_id", "size", inline(arrays_zip("signature", "lacking"))
    )
    counted = (
        profiles.select(explode("signature").alias("signature"))
        .groupBy("signature")
        .count()
    )
    repeated = materialize(counted.filter("count > 1"), "repeated")
    postings = materialize(
        split_by_bitmap_filter(postings, repeated, "signature")[0], "postings"
    )
    pivot = F.min(struct("lacking", "doc_id", "size")).alias("pivot")
    any_early = bool_or(_is_in_index_prefix(similarity)).alias("any_early")
    buckets = postings.groupBy("signature").agg(
        F.count("*").alias("documents"), pivot, any_early
    )
    return lookup_join(
        postings,
        buckets.filter("documents > 1 AND any_early").drop("any_early"),
        ["signature"],
    )


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Add the details of `a` and of `b`. One `a` may be in a great many pairs, so that join is salted."""
    a, b = (
        details.toDF(side, *(f"{side}_{name}" for name in details.columns[1:]))
        for side in "ab"
    )
    return lookup_join(pairs, a, ["a"]).join(b, "b")


@materialized
def _components(links: DataFrame) -> DataFrame:
    """Connected components of links that mostly form stars around their `a`. The stars are contracted first."""
    offers = links.select(
        explode(array("a", "b")).alias("node"), col("a").alias("component")
    )
    hubs = materialize(
        offers.groupBy("node").agg(F.min("component").alias("component")), "hubs"
    )
    between_hubs = relabel(relabel(links.select("a", "b"), "a", hubs), "b", hubs)
    return relabel(hubs, "component", connected_components(between_hubs))


def _to_list_column(arrays: list[np.ndarray], dtype: type) -> pa.Array:
    return to_list_array(
        np.concatenate(arrays).astype(dtype), lengths_to_offsets(list(map(len, arrays)))
    )
