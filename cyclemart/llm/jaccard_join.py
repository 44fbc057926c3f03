"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

Spark prunes the candidates and splits them into tiles of bounded size. DivideSkip then searches each
tile's inverted index for similar pairs, which become graph edges. No step introduces false negatives.

1. Deduplicate: documents with identical shingle sets become one node.
2. Prune: a node with too many unique shingles cannot reach the threshold with any other node.
   Counting one range of shingle hashes across the corpus is enough to eliminate most nodes.
3. Prefix filter: two similar nodes share one of their rarest shingles. Nodes in that shingle's
   posting list join the neighbourhood of the list's leader (the node with the fewest rare
   shingles), so near-duplicates are compared only a few times.
4. Split each neighbourhood into partitions and search each one together with the leader.
5. Search across partitions only for nodes that are not yet in their neighbourhood's largest
   component. This keeps the cost linear for very large clusters of near-duplicates.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    hash_ngrams,
    hash_pairs,
    to_list_array,
)
from cyclemart.llm.bloom import split_by_bloom_filter
from cyclemart.llm.corpus import keyed_texts, deduplicate_by_group, join_texts
from cyclemart.llm.divide_skip import InvertedIndex
from cyclemart.llm.tasks import Materializer, map_slices, working_tables
from cyclemart.llm.words import split_words
from cyclemart.operators.components import connected_components
from cyclemart.operators.joins import lookup_join, union_all
from cyclemart.storage.scratch import materialize

# Target nodes per partition, reduced if the shingle limit would be exceeded. A tile spans at most two partitions.
PART_NODES = 128
SHINGLES_PER_PARTITION = 1 << 19

# Use smaller partitions for the within-partition search. This reduces task skew and replicates only the leader.
_PARTITION_SPLIT_FACTOR = 4

# Shingles in at most this many nodes are treated as equally rare, so most can skip the frequency join.
_MAX_RARE_FREQUENCY = 8


@dataclass(frozen=True)
class _JaccardSimilarity:
    """Similarity parameters and the executor-side shingling and search logic."""

    shingle_words: int
    threshold: Fraction

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()
        ngrams = hash_ngrams(hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                shingles = np.sort(ngrams[start : end - self.shingle_words + 1])
                sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
            else:
                sets.append(
                    hash_pairs(hash_ngrams(hashes[start:end], end - start), end - start)
                )
        return sets

    def summarize(self, batch: pa.RecordBatch) -> list[pa.Array]:
        """Return each set's digest, size and shingles in the lowest ``2 * (1 - threshold)`` of the hash space."""
        sets = self._sets(batch["text"])
        hash_limit = np.uint64(min(int(2 * (1 - self.threshold) * 2**64), 2**64 - 1))
        digests = pa.array(
            [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
        )
        in_range = [shingles[: shingles.searchsorted(hash_limit)] for shingles in sets]
        return [
            digests,
            pa.array([len(shingles) for shingles in sets]),
            _sets_to_list_array(in_range),
        ]

    def shingle(self, batch: pa.RecordBatch) -> list[pa.Array]:
        """Return each text's full shingle set, sorted by unsigned hash."""
        return [_sets_to_list_array(self._sets(batch["text"]))]

    def search(self, tile: pa.Table, every_link: bool) -> pa.Table:
        """Find edges between a tile's two sides, or within the tile if it has only one side.

        Nodes already known to be connected are not compared unless ``every_link`` is set.
        """
        tile = tile.sort_by(
            [("side", "ascending"), ("size", "ascending"), ("node", "ascending")]
        )
        index = InvertedIndex(
            *from_list_array(tile["shingles"].combine_chunks()), self.threshold
        )
        sides, nodes, sizes, labels = (
            tile[name].to_numpy().copy()
            for name in ("side", "node", "size", "component")
        )
        num_queries = np.count_nonzero(sides == sides[0])
        edges = []
        for query in range(num_queries):
            start = query + 1 if num_queries == len(tile) else num_queries
            if (labels[start:] == labels[query]).all():
                continue
            for other, overlap in index.search(
                query,
                start,
                lambda other, current=query: labels[other] != labels[current],
            ):
                edges.append(
                    (
                        nodes[query],
                        nodes[other],
                        overlap,
                        sizes[query] + sizes[other] - overlap,
                    )
                )
                if not every_link:
                    labels[labels == labels[other]] = labels[query]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 4).T),
            ["node", "other", "overlap", "union"],
        )


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(sets).view(np.int64),
        sizes_to_offsets([len(shingles) for shingles in sets]),
    )


def _compute_partition_count(condition: Column, nodes_per_partition: int) -> Column:
    num_nodes = count_if(condition)
    num_shingles = F.sum(when(condition, col("size")).otherwise(0))
    return greatest(
        ceil(num_nodes / nodes_per_partition),
        ceil(num_shingles / SHINGLES_PER_PARTITION),
    )


class _SimilarityJoin:
    """Spark steps of the self-join. A ``node`` is a distinct, non-empty shingle set from documents with an id."""

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, store: Materializer
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold lies above 0 and at most at 1"
            )
        self._similarity = _JaccardSimilarity(
            shingle_words, Fraction(threshold).limit_denominator(1_000_000)
        )
        self._store = store
        schema = "digest binary, size long, in_range array<long>"
        summaries = map_slices(
            keyed_texts(docs), self._similarity.summarize, schema, keep=["row_key"]
        )
        self.is_linkable = (col("size") > 0) & isnotnull("row_key.doc_id")
        first_row = F.min(struct("row_key", col("serial").alias("node"), "size")).alias(
            "first"
        )
        with working_tables(docs.sparkSession) as store_temp:
            summaries = store_temp(
                summaries.withColumn("serial", monotonically_increasing_id())
            )
            self.rows = store(summaries.drop("in_range"))
            deduplicated = (
                self.rows.filter(self.is_linkable).groupBy("digest").agg(first_row)
            )
            self.nodes = store(deduplicated.select("digest", "first.*"))
            candidates = store(self._not_isolated(summaries))
        with_text = join_texts(docs, candidates).dropDuplicates(["row_key"])
        self._sets = store(
            map_slices(
                with_text,
                self._similarity.shingle,
                "shingles array<long>",
                ["node", "size"],
            )
        )

    def _spare(self) -> Column:
        """Return the maximum number of a node's shingles that can be missing from a similar node."""
        numerator, denominator = self._similarity.threshold.as_integer_ratio()
        return expr(f"size * {denominator - numerator} div {denominator}")

    def _not_isolated(self, summaries: DataFrame) -> DataFrame:
        """Filter out nodes with too many corpus-unique ``in_range`` shingles to reach the threshold."""
        rows = summaries.select(col("serial").alias("node"), "in_range")
        duplicates = self._store(
            rows.select("node").join(self.nodes, "node", "left_anti")
        )
        likely_duplicates, non_duplicates = split_by_bloom_filter(
            rows, duplicates, "node"
        )
        deduplicated = non_duplicates.union(
            likely_duplicates.join(duplicates, "node", "left_anti")
        )
        postings = deduplicated.select("node", explode("in_range").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            *alias_columns(length=count("*"), node=F.min("node"))
        )
        unique_counts = (
            shingle_stats.filter("length = 1")
            .groupBy("node")
            .agg(count("*").alias("own"))
        )
        with_counts = self.nodes.join(unique_counts, "node", "left")
        return with_counts.filter(coalesce("own", lit(0)) <= self._spare()).select(
            "row_key", "node", "size"
        )

    def _rarest_shingles(self) -> DataFrame:
        """Return each node's prefix: its first ``_spare() + 1`` shingles, globally ordered by frequency, then hash."""
        postings = self._sets.select("node", explode("shingles").alias("shingle"))
        frequent = self._store(
            postings.groupBy("shingle")
            .count()
            .filter(col("count") > _MAX_RARE_FREQUENCY)
        )
        by_frequency = sort_array(collect_list(struct("count", "shingle")))[
            "shingle"
        ].alias("common")
        likely_frequent, _ = split_by_bloom_filter(postings, frequent, "shingle")
        with_counts = lookup_join(likely_frequent, frequent, "shingle", how="inner")
        frequent_by_node = self._store(with_counts.groupBy("node").agg(by_frequency))
        likely_matched, unmatched = split_by_bloom_filter(
            self._sets, frequent_by_node, "node"
        )
        sets = union_all(
            [likely_matched.join(frequent_by_node, "node", "left"), unmatched]
        )
        sets = sets.withColumn("common", coalesce("common", array()))
        ordered = concat(array_except("shingles", "common"), "common")
        prefix = F.slice(ordered, 1, (self._spare() + 1).cast("int"))
        return sets.select(
            "node",
            "size",
            *alias_columns(oddity=col("size") - size("common"), rarest=prefix),
        )

    def neighbourhoods(self) -> DataFrame:
        """Return ``leader``, ``node`` and ``size`` rows such that any two similar nodes share a leader.

        A pair only needs to be compared in the posting list of its first shared shingle. Positional filtering
        therefore drops a posting if the node has too few shingles left to match even the list's smallest node.
        """
        prefixes = self._store(self._rarest_shingles())
        postings = prefixes.select(
            "node", "size", "oddity", posexplode("rarest").alias("place", "shingle")
        )
        leader = F.min(struct("oddity", "node"))["node"]
        shingle_stats = postings.groupBy("shingle").agg(
            *alias_columns(leader=leader, least=F.min("size"), length=count("*"))
        )
        leaders = self._store(shingle_stats.filter("length > 1").drop("length"))
        numerator, denominator = self._similarity.threshold.as_integer_ratio()
        members = lookup_join(postings, leaders, "shingle", how="inner")
        members = members.filter(
            f"(size - place) * {numerator + denominator} >= (size + least) * {numerator}"
        )
        return self._store(members.select("leader", "node", "size").distinct())

    def _search(
        self, members: DataFrame, tiles: DataFrame, every_link: bool
    ) -> DataFrame:
        similarity = self._similarity

        def search_tile(tile: pa.Table) -> pa.Table:
            return similarity.search(tile, every_link)

        # Join before exploding the tiles so each shingle set is joined only once per neighbourhood.
        sets, _ = split_by_bloom_filter(self._sets, members, "node")
        with_shingles = tiles.select("leader", "node", "component", "tiles").join(
            sets, "node"
        )
        grouped = (
            with_shingles.select("*", inline("tiles"))
            .drop("tiles")
            .groupBy("leader", "low", "high")
        )
        return self._store(
            grouped.applyInArrow(
                search_tile, "node long, other long, overlap long, union long"
            )
        )

    def links_within_parts(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return edges spanning each partition's components, and the members of multi-partition neighbourhoods."""
        num_partitions = _compute_partition_count(
            lit(True), math.ceil(PART_NODES / _PARTITION_SPLIT_FACTOR)
        )
        partition_counts = members.groupBy("leader").agg(num_partitions.alias("parts"))
        with_counts = lookup_join(
            members, self._store(partition_counts.filter("parts > 1")), "leader"
        ).fillna(1, ["parts"])
        hash_partition = array(pmod(xxhash64("node"), "parts"))
        partitions = when(
            col("node") == col("leader"), sequence(lit(0), col("parts") - 1)
        ).otherwise(hash_partition)
        tiles = transform(
            partitions,
            lambda part: struct(*alias_columns(low=part, high=part, side=part)),
        )
        tiled = with_counts.withColumns({"component": col("node"), "tiles": tiles})
        return self._search(members, tiled, every_link=False), with_counts.filter(
            "parts > 1"
        ).drop("parts")

    def links_of_strays(self, members: DataFrame, every_link: bool) -> DataFrame:
        """Find edges from members flagged ``is_stray`` to other components in the same neighbourhood."""
        is_outlier = col("is_stray")
        count_exprs = alias_columns(
            strays=_compute_partition_count(is_outlier, PART_NODES),
            others=_compute_partition_count(~is_outlier, PART_NODES),
        )
        partition_counts = members.groupBy("leader").agg(*count_exprs)
        with_counts = lookup_join(
            members,
            self._store(partition_counts.filter("strays > 0")),
            "leader",
            how="inner",
        )
        node_hash = xxhash64("node")
        num_outlier_parts = col("strays")
        partition = when(is_outlier, pmod(node_hash, num_outlier_parts)).otherwise(
            num_outlier_parts + pmod(node_hash, "others")
        )
        targets = sequence(
            lit(0),
            when(is_outlier, num_outlier_parts + col("others")).otherwise(
                num_outlier_parts
            )
            - 1,
        )
        tiles = transform(
            targets,
            lambda target: struct(
                *alias_columns(
                    low=least(partition, target),
                    high=greatest(partition, target),
                    side=partition,
                )
            ),
        )
        return self._search(members, with_counts.withColumn("tiles", tiles), every_link)

    def _components_of(self, edges: DataFrame) -> DataFrame:
        endpoints = edges.select(
            col("node").alias("tie"), explode(array("node", "other")).alias("node")
        )
        return self._store(
            connected_components(endpoints.select("node", "tie").distinct())
        )

    def components(self) -> DataFrame:
        """Return ``node`` and ``component`` for every node with at least one edge."""
        edges, pending_members = self.links_within_parts(self.neighbourhoods())
        components = self._components_of(edges)
        labelled = self._store(_with_component(pending_members, components))
        component_sizes = (
            labelled.groupBy("leader", "component").count().groupBy("leader")
        )
        largest = component_sizes.agg(
            *alias_columns(
                main=F.max(struct("count", "component"))["component"], kinds=count("*")
            )
        )
        largest = self._store(largest.filter("kinds > 1"))
        if largest.isEmpty():
            return components
        flagged = lookup_join(labelled, largest, "leader", how="inner").withColumn(
            "is_stray", expr("component != main")
        )
        new_edges = self.links_of_strays(self._store(flagged), every_link=False)
        return (
            components
            if new_edges.isEmpty()
            else self._components_of(edges.union(new_edges))
        )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _classes(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return each row's ``row_key``, ``size`` and ``first``, the minimum key in its component (null if unlinkable)."""
    with working_tables(docs.sparkSession) as store:
        join = _SimilarityJoin(docs, shingle_words, threshold, store)
        nodes = store(
            _with_component(join.nodes, join.components()).select(
                "digest", "row_key", "component"
            )
        )
        min_keys = store(
            nodes.groupBy("component").agg(F.min("row_key").alias("first"))
        )
        by_digest = store(
            lookup_join(nodes.drop("row_key"), min_keys, "component").drop("component")
        )
        rows = lookup_join(
            join.rows.select("row_key", "digest", "size"), by_digest, "digest"
        )
        return materialize(
            rows.select(
                "row_key", "size", when(join.is_linkable, col("first")).alias("first")
            )
        )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its cluster.

    Each document is represented by its set of ``shingle_words``-word shingles, split on ASCII whitespace
    with A-Z lowercased. A shorter text forms a single shingle. Two documents share an edge if their
    Jaccard similarity is at least ``threshold`` (inclusive), and clusters are the connected components.

    A null text or one with no words has an empty set and no edges. A row with a null id has no edges
    and a null component. Rows with duplicate ids are treated as separate documents. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    component = coalesce("first.doc_id", "row_key.doc_id")
    rows = _classes(docs, shingle_words, threshold)
    return rows.select(
        "row_key.doc_id", *alias_columns(n_shingles=col("size"), component_id=component)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with the minimum id, per ``cluster_near_duplicates`` cluster. All columns are preserved."""
    linkable = _classes(docs, shingle_words, threshold).filter(isnotnull("first"))
    return deduplicate_by_group(
        docs, linkable.withColumn("kept", col("row_key") == col("first"))
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    Similarity is defined as in ``cluster_near_duplicates``, and each set is represented by its minimum
    document id. The pairs have ``left_id``, ``right_id`` and ``jaccard``; the mapping has ``doc_id`` and
    ``representative_id``. The pair count is quadratic in the number of near-duplicates of a text, so
    prefer ``cluster_near_duplicates`` if you only need the clusters.
    """
    with working_tables(docs.sparkSession) as store:
        join = _SimilarityJoin(docs, shingle_words, threshold, store)
        candidates = join.neighbourhoods().withColumns(
            {"component": col("node"), "is_stray": lit(True)}
        )
        edges = join.links_of_strays(candidates, every_link=True)
        ids = join.nodes.select("node", "row_key.doc_id")
        with_source_id = lookup_join(edges, ids.toDF("node", "one"), "node")
        edges = lookup_join(
            with_source_id, ids.toDF("other", "two"), "other", keys_like=edges
        )
        endpoints = alias_columns(
            left_id=least("one", "two"), right_id=greatest("one", "two")
        )
        pairs = edges.select(
            *endpoints, (col("overlap") / col("union")).alias("jaccard")
        ).distinct()
        representatives = join.nodes.select(
            "digest", col("row_key.doc_id").alias("representative_id")
        )
        linkable = join.rows.filter(join.is_linkable).select("row_key.doc_id", "digest")
        members = lookup_join(linkable, representatives, "digest")
        return materialize(pairs), materialize(members.drop("digest"))
