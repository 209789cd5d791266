"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Sketch each text once. Texts with identical sets are linked immediately and reduced to one representative.
2. Split the sketch registers into LSH bands. Documents that match in a band share a bucket. Each is paired only with
   the bucket's smallest id (the pivot), so the number of pairs is linear in the bucket size.
3. Prune unlikely pairs using a likelihood estimate from the two sketches. Verify the rest on their full sets.
4. Most buckets now fall within one connected component. In the others, two members may be similar even though neither
   matches the pivot. ``_PrefixFilter`` finds exactly those links, so no bucket is ever capped or skipped.

A pair at the threshold is missed only if it shares too few bands, with a probability of about one in a million.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
    substring,
    to_json,
    xxhash64,
)

from hearthmark.llm.components import Components
from hearthmark.llm.ragged import Ragged
from hearthmark.llm.set_sketch import REGISTERS, JointEstimate, sketch
from hearthmark.llm.tasks import (
    Columns,
    map_batches,
    map_contents,
    materialize_table,
    sanitize_text,
)
from hearthmark.llm.words import GOLDEN_RATIO_64, Words, mix
from hearthmark.operators.skew import join_lookup
from hearthmark.session import materialize

_FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size (``shingle_words``) and minimum Jaccard similarity (``percent``) for linking two documents."""

    shingle_words: int = 5
    percent: int = 75

    def banding(self) -> tuple[int, int]:
        """Return the largest band width (in registers) that meets the recall target, and the band matches to require."""
        for width in (16, 8, 4, 2, 1):
            bands, match_prob = REGISTERS // width, (self.percent / 100) ** width
            cdf = accumulate(
                math.comb(bands, k) * match_prob**k * (1 - match_prob) ** (bands - k)
                for k in range(bands)
            )
            if min_bands := sum(prob <= _FALSE_NEGATIVE_RATE for prob in cdf):
                return width, min_bands
        raise ValueError(
            f"{REGISTERS} registers cannot find a similarity of {self.percent}%"
        )


def shingle_sets(texts: pa.Array, size: int) -> Ragged:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under ``size`` words is a single shingle."""
    words = Words.of(pc.ascii_lower(texts)).hashes()
    positions = words.places()
    remaining = np.repeat(words.lengths, words.lengths) - positions
    padded = np.pad(words.values, (0, size))
    hashes = np.zeros(len(positions), np.uint64)
    for step in range(size):
        hashes = np.where(
            remaining > step,
            mix(hashes + GOLDEN_RATIO_64) ^ padded[step : step + len(positions)],
            hashes,
        )
    shingles = Ragged(hashes, words.offsets).where(
        (remaining >= size) | (positions == 0)
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    return shingles.where(
        (shingles.values != np.roll(shingles.values, 1)) | (shingles.places() == 0)
    )


def _join_pair_columns(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Join both documents' columns from ``table`` onto each pair, prefixed with ``first_`` and ``second_``."""

    def prefix_columns(side: str) -> DataFrame:
        return table.toDF(
            *(
                side if column == "doc_id" else f"{side}_{column}"
                for column in table.columns
            )
        )

    return join_lookup(prefix_columns("second"), pairs, ["second"]).join(
        prefix_columns("first"), "first"
    )


def _filter_by_sketch(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sides = "first", "second"
            registers = [
                Ragged.from_bytes(batch[f"{side}_registers"], "<u2").values
                for side in sides
            ]
            sizes = [batch[f"{side}_n_shingles"].to_numpy() for side in sides]
            estimate = JointEstimate(
                *(values.reshape(-1, REGISTERS) for values in registers), *sizes
            )
            yield batch.select(sides).filter(estimate.may_reach(percent / 100)).columns

    return map_batches(
        _join_pair_columns(pairs, sketches),
        filter_batches,
        "first bigint, second bigint",
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    intersection_size = "bigint(size(array_intersect(first_shingles, second_shingles)))"
    is_similar = f"{100 + percent} * {intersection_size} >= {percent}L * (size(first_shingles) + size(second_shingles))"
    return _join_pair_columns(pairs, sets).where(is_similar).select("first", "second")


class _PrefixFilter:
    """Generate cross-component candidate pairs by prefix filtering, with no false negatives.

    Only shingles that occur in multiple components can link them. Each document orders those shingles rarest first,
    and ``reach`` is the suffix length at each one. The overlap of two documents is bounded by the reach of their first
    common shingle, so only high-reach shingles need to be joined. Widely shared passages sort last and are excluded.
    """

    def __init__(self, sets: DataFrame, components: Components, percent: int) -> None:
        doc_shingles = components.label(sets, "doc_id", "component").selectExpr(
            "doc_id",
            "component",
            "bigint(size(shingles)) AS size",
            "explode(shingles) AS shingle",
        )
        spans_components = F.min("component") != F.max("component")
        shared_shingles = (
            doc_shingles.groupBy("shingle")
            .agg(count("*").alias("holders"), spans_components.alias("spread"))
            .where("spread")
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(
            desc("holders"), "shingle"
        )
        frequencies_df = join_lookup(
            doc_shingles.drop("component"), shared_shingles.drop("spread"), ["shingle"]
        )
        ranked_df = frequencies_df.select(
            "doc_id",
            "size",
            "shingle",
            count("*").over(frequency_window).alias("reach"),
        )
        self._prefixes = materialize(
            ranked_df.where(f"100 * reach >= {percent} * size")
        )
        # The overlap must cover a larger fraction of the smaller document, so its prefix is shorter.
        self._as_smaller = self._prefixes.where(
            f"{100 + percent} * reach >= {2 * percent} * size"
        ).selectExpr(
            "doc_id AS other", "size AS other_size", "shingle", "reach AS other_reach"
        )
        self._could_link = expr(
            f"{100 + percent} * least(reach, other_reach) >= {percent} * (size + other_size)"
        )

    def with_most_typical(self, components: Components) -> DataFrame:
        """Pair each document with one representative per shingle, to merge large clusters before the exhaustive join."""
        representative = F.max(
            struct(
                expr("other_reach / other_size AS share"),
                "other",
                "other_size",
                "other_reach",
            )
        )
        representatives = (
            self._as_smaller.groupBy("shingle")
            .agg(representative.alias("holder"))
            .select("shingle", "holder.*")
        )
        joined_df = join_lookup(
            self._prefixes,
            components.label(representatives, "other", "other_component"),
            ["shingle"],
        )
        return self._pairs(components.label(joined_df, "doc_id", "component"))

    def with_all_others(self, components: Components) -> DataFrame:
        """Return all remaining candidates, joining a component's members only if its aggregate bounds allow a match."""
        members = components.label(self._as_smaller, "other", "other_component")
        bounds = members.groupBy("shingle", "other_component").agg(
            F.min("other_size").alias("other_size"),
            F.max("other_reach").alias("other_reach"),
        )
        joined_df = join_lookup(
            components.label(self._prefixes, "doc_id", "component"), bounds, ["shingle"]
        )
        candidates = joined_df.where(
            self._could_link
            & expr("component != other_component AND other_size <= size")
        )
        pairs = join_lookup(
            members,
            candidates.drop("other_size", "other_reach"),
            ["shingle", "other_component"],
        )
        return self._pairs(pairs.where("other_size <= size"))

    def _pairs(self, joined_df: DataFrame) -> DataFrame:
        cross_component_df = joined_df.where(
            self._could_link & expr("component != other_component")
        )
        return cross_component_df.selectExpr(
            "other AS first", "doc_id AS second"
        ).distinct()


def _find_shared_buckets(sketches: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and ``pivot`` (the bucket's smallest id) for LSH buckets with multiple members."""
    bands = sketches.select(
        "doc_id", "registers", explode(sequence(lit(0), lit(REGISTERS // width - 1)))
    )
    bucket = xxhash64(
        "col", substring("registers", 2 * width * col("col") + 1, 2 * width)
    )
    members = bands.select("doc_id", bucket.alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("members")
    )
    return materialize(
        join_lookup(members, buckets.where("members > 1").drop("members"), ["bucket"])
    )


def _filter_by_bucket_count(members: DataFrame, min_buckets: int) -> DataFrame:
    return (
        members.groupBy("doc_id")
        .count()
        .where(col("count") >= min_buckets)
        .select("doc_id")
    )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``.

    The full ``text`` is split into words on ASCII whitespace, with A to Z lowercased. Null or blank texts have no
    shingles and no links. The similarity threshold is inclusive. Rows sharing an id are treated as one document, but
    each appears in the output. Rows with a null id have no component and are kept. Other columns are ignored; empty
    input gives empty output.
    """
    size, percent, (width, min_bands) = (
        config.shingle_words,
        config.percent,
        config.banding(),
    )

    def compute_signatures(texts: pa.Array) -> Columns:
        sets = shingle_sets(texts, size)
        digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
        return [
            sets.lengths,
            digests,
            Ragged.from_lengths(
                sketch(sets).ravel(), [REGISTERS] * len(sets)
            ).to_bytes(),
        ]

    def compute_shingles(texts: pa.Array) -> Columns:
        return [shingle_sets(texts, size).view("i8").to_lists()]

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    signatures = materialize_table(
        map_contents(
            texts,
            compute_signatures,
            "n_shingles bigint, digest binary, registers binary",
        )
    )
    eligible_df = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
    by_set = eligible_df.groupBy("digest", "n_shingles", "registers")
    representatives = materialize_table(
        by_set.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    duplicate_digests = representatives.where("copies > 1").selectExpr(
        "digest", "doc_id AS first"
    )
    exact_pairs = join_lookup(eligible_df, duplicate_digests, ["digest"]).selectExpr(
        "first", "doc_id AS second"
    )

    members = _find_shared_buckets(representatives, width)
    candidate_ids = materialize(_filter_by_bucket_count(members, min_bands))
    sketches = join_lookup(
        representatives.select("doc_id", "n_shingles", "registers"),
        candidate_ids,
        ["doc_id"],
    )
    sets = materialize_table(
        map_contents(
            join_lookup(texts, candidate_ids, ["doc_id"]).distinct(),
            compute_shingles,
            "shingles array<bigint>",
        )
    )

    non_pivots = members.where("doc_id != pivot")
    pivot_pairs = non_pivots.selectExpr("pivot AS first", "doc_id AS second").distinct()
    verified_pairs = _verify_pairs(
        _filter_by_sketch(pivot_pairs, sketches, percent), sets, percent
    )
    components = Components.of_no_links(docs.sparkSession).with_links(
        verified_pairs.unionByName(exact_pairs)
    )

    by_bucket = components.label(non_pivots, "doc_id", "component").groupBy("bucket")
    mixed_buckets = (
        by_bucket.agg((F.min("component") != F.max("component")).alias("mixed"))
        .where("mixed")
        .select("bucket")
    )
    unresolved_ids = _filter_by_bucket_count(
        join_lookup(non_pivots, mixed_buckets, ["bucket"]), min_bands
    )
    prefix_filter = _PrefixFilter(
        join_lookup(sets, unresolved_ids, ["doc_id"]), components, percent
    )
    for find_candidates in (
        prefix_filter.with_most_typical,
        prefix_filter.with_all_others,
    ):
        components = components.with_links(
            _verify_pairs(find_candidates(components), sets, percent)
        )

    labelled_df = components.label(
        signatures.select("doc_id", "n_shingles"), "doc_id", "component_id"
    )
    return labelled_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``.

    Rows with a null id are all kept. If several rows share the retained id, the one whose JSON sorts first is kept.
    """
    id_counts = find_near_duplicates(docs, config).groupBy("doc_id", "kept").count()
    rows = docs.select("doc_id", struct("*").alias("row"))
    flagged_df = join_lookup(
        rows, id_counts.where("NOT kept OR count > 1").drop("count"), ["doc_id"], "left"
    )
    deduplicated_df = (
        flagged_df.where("kept")
        .groupBy("doc_id")
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return (
        flagged_df.where("kept IS NULL")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )
