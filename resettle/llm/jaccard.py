"""Group near-duplicates with an exact Jaccard join on word shingles, computed as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A times its transpose counts the shingles shared by each
pair of documents. Two rows are linked if they meet the similarity threshold. Only the tiles of the product
that can contain a new link are computed, each from a bounded number of rows:

1. Rows with the same anchor (the blocking key) are likely to be similar and form the diagonal tiles. If they
   span several tiles, the most typical row is replicated to each as a hub, and one representative per
   component advances to the next pass. This connects even a billion duplicates in a few passes, without
   enumerating their pairs.
2. Linked rows must share one of their rarest shingles (prefix filtering), and its position in each row bounds
   the size of the other (positional filtering). Rows that pass these filters and are not yet connected are
   compared in the off-diagonal tiles.

The anchor only determines which step finds a link. Shingles are compared by their 64-bit hashes.

Dissimilar texts made up entirely of common shingles, such as forms filled in from short lists, defeat the
filters in step 2 and require an all-pairs comparison. They use wide tiles so that each row is replicated only
a few times, and a cheap product of feature-hashed rows selects the few candidates for exact verification.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from resettle.llm.arrays import (
    flatten_list_array,
    sizes_to_offsets,
    iter_bounded_slices,
)
from resettle.llm.corpus import (
    BLOCK_BYTES,
    DOCUMENT_KEY,
    keyed,
    find_removals,
    settle,
    materialize_and_count,
    apply_removals,
    workspace,
)
from resettle.llm.incidence import folded_rows, build_incidence_rows, count_overlaps
from resettle.operators.components import connected_components
from resettle.operators.joins import lookup_join
from resettle.runtime import task_count

# Shingle budget per row: a tile side is also full once it holds tile_rows times this many shingles.
_SHINGLES_PER_ROW = 2048

# Each side of a wide tile holds up to _WIDE_SHINGLES shingles, with every row counted as at least _MIN_SHINGLES.
_WIDE_SHINGLES = 2 << 20
_MIN_SHINGLES = 64

# Tasks multiply strips of _STRIP_ROWS rows, feature-hashed to four columns per shingle, capped at _FOLDED_COLUMNS.
_STRIP_ROWS = 1024
_FOLDED_COLUMNS = 8192


def group_near_duplicates(
    docs: DataFrame,
    n_words: int = 5,
    percent: int = 75,
    tile_rows: int = 256,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the document key, ``n_shingles``, ``component_id``, ``group_size`` and ``kept`` for each row of ``docs``.

    A text's shingle set is its distinct sequences of ``n_words`` words, split on ASCII whitespace with A-Z
    lowercased; a shorter text is a single shingle. Two rows are linked if their intersection is at least
    ``percent`` percent of their union. ``component_id`` is the smallest id in the row's connected component,
    ``group_size`` is the component's row count, and ``kept`` flags the row with that id.

    Texts that are null or have no words have no shingles or links. Texts are never truncated. Rows with
    null or duplicate ids are included. Null ids sort last, ties are broken by text hash, and identical rows
    get the same ``kept`` value. Other columns are ignored, and empty input produces empty output.

    Args:
        docs: The input documents.
        n_words: Number of words per shingle.
        percent: Minimum Jaccard similarity for a link, from 1 to 100.
        tile_rows: Approximate number of rows per tile side. Does not affect the result.
        block_bytes: Bytes of text that a task holds at once. Does not affect the result.
    """
    matrix = _build_incidence_matrix(docs, n_words, percent, block_bytes)
    product = _TiledProduct(
        matrix.filter("anchor IS NOT NULL").drop(*DOCUMENT_KEY), percent, tile_rows
    )

    labels = product.diagonal()
    links, n_links = materialize_and_count(product.off_diagonal(labels), "links")
    if n_links:
        components = connected_components(links).selectExpr("id AS label", "component")
        labels = lookup_join(labels, components, "label").withColumn(
            "label", F.coalesce("component", "label")
        )

    sort_key = F.struct(F.isnull("doc_id").alias("last"), *DOCUMENT_KEY)
    rows = matrix.select(
        *DOCUMENT_KEY,
        F.col("size").alias("n_shingles"),
        "anchor",
        "node",
        sort_key.alias("rank"),
    )
    members = settle(
        rows.filter("anchor IS NOT NULL").join(labels.select("node", "label"), "node"),
        "members",
    )
    groups = members.groupBy("label").agg(
        F.min("rank").alias("first"), F.count("*").alias("group_size")
    )
    doc_cols = [*DOCUMENT_KEY, "n_shingles"]
    grouped = lookup_join(members, groups, "label").selectExpr(
        *doc_cols, "first.doc_id AS component_id", "group_size", "rank = first AS kept"
    )
    return grouped.union(
        rows.filter("anchor IS NULL").selectExpr(*doc_cols, "doc_id", "1L", "true")
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep one row of ``docs`` per group found by ``group_near_duplicates``, with all columns unchanged."""
    with workspace(docs.sparkSession, "lost-documents") as persist_result:
        removals = persist_result(
            find_removals(group_near_duplicates(docs, n_words, percent))
        )
    return apply_removals(docs, removals)


def count_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 75, tile_rows: int = 256
) -> DataFrame:
    """Return each row's document key and ``n_links``, the number of other rows it is linked to.

    Links and edge cases follow ``group_near_duplicates``. Pairs are never materialized, and identical shingle
    sets are multiplied only once. Unlike grouping, counting requires every tile between a group's distinct sets.
    """
    set_digest = F.when(
        F.size("columns") == F.col("size"), F.sha2(F.to_json("columns"), 256)
    )
    matrix = _build_incidence_matrix(docs, n_words, percent, BLOCK_BYTES)
    rows = matrix.select(
        *DOCUMENT_KEY,
        "node",
        "anchor",
        F.coalesce(set_digest, F.expr("string(node)")).alias("set"),
    )
    by_set = rows.filter("anchor IS NOT NULL").groupBy("set")
    set_counts = settle(
        by_set.agg(F.min("node").alias("node"), F.count("*").alias("copies")),
        "distinct-sets",
    )
    distinct_rows = settle(
        matrix.join(set_counts, "node").drop(*DOCUMENT_KEY, "set"), "distinct-rows"
    )
    set_links = set_counts.join(
        _TiledProduct(distinct_rows, percent, tile_rows).linked_copies(), "node", "left"
    )
    link_counts = set_links.selectExpr(
        "set", "coalesce(n_linked, 0) + copies - 1 AS n_links"
    )
    return lookup_join(rows, link_counts, "set").selectExpr(
        *DOCUMENT_KEY, "coalesce(n_links, 0) AS n_links"
    )


def _build_incidence_matrix(
    docs: DataFrame, n_words: int, percent: int, block_bytes: int
) -> DataFrame:
    """Materialize the incidence matrix with a unique ``node`` id per row."""
    if n_words < 1 or not 1 <= percent <= 100:
        raise ValueError("n_words must be at least 1, and percent from 1 to 100")
    rows = build_incidence_rows(keyed(docs, "text"), n_words, percent, block_bytes)
    return settle(rows.withColumn("node", F.monotonically_increasing_id()), "incidence")


@dataclass(frozen=True)
class _TiledProduct:
    """The tiled product of ``rows`` (incidence matrix rows with node ids) and its transpose."""

    rows: DataFrame
    percent: int
    tile_rows: int

    def diagonal(self) -> DataFrame:
        """Assign each ``node`` a ``label`` from the tiles of its ``anchor``. Only connected nodes share a label.

        ``was_split`` is true if the anchor's rows spanned several tiles. ``is_copy`` flags a duplicate of an
        unflagged row with the same label and shingle set.
        """
        percent = self.percent
        labels_by_pass = []
        rows = self.rows
        n_previous = None
        schema = (
            "node long, anchor long, label long, was_split boolean, is_copy boolean"
        )
        needs_next_pass = "was_split AND node = label"
        while True:
            tile_labels = self._diagonal_tiles(rows).applyInArrow(
                lambda tile: _label_tile(tile, percent), schema
            )
            labels, n_remaining = materialize_and_count(
                tile_labels, "tile-labels", needs_next_pass
            )
            labels_by_pass.append(labels)
            if not n_remaining or (
                n_previous is not None and 2 * n_remaining > n_previous
            ):
                break
            rows = settle(
                rows.join(labels.filter(needs_next_pass), "node", "left_semi"),
                "representatives",
            )
            n_previous = n_remaining

        labels = labels_by_pass.pop()
        for pass_labels in reversed(labels_by_pass):
            label_mapping = labels.selectExpr("node AS label", "label AS merged")
            labels = (
                lookup_join(pass_labels, label_mapping, "label")
                .withColumn("label", F.coalesce("merged", "label"))
                .drop("merged")
            )
        return settle(labels, "labels") if labels_by_pass else labels

    def off_diagonal(self, labels: DataFrame) -> DataFrame:
        """Return enough label pairs ``(a, b)`` to connect all linked rows."""
        percent = self.percent
        # This many slices already give every task some tiles; more would only increase row replication.
        target_slices = math.ceil(2 * math.sqrt(task_count(labels.sparkSession)))
        min_slices = F.ceil(
            F.sum(F.greatest("size", F.lit(_MIN_SHINGLES))) / _WIDE_SHINGLES
        )
        tiles = self._tiles(
            labels,
            F.least(self._n_slices(), F.greatest(min_slices, F.lit(target_slices))),
        )
        return tiles.applyInArrow(
            lambda tile: _link_wide_tile(tile, percent), "a long, b long"
        )

    def linked_copies(self) -> DataFrame:
        """Return ``(node, n_linked)``, where ``n_linked`` sums ``copies`` over the other rows linked to the node."""
        percent = self.percent
        singleton_labels = self.rows.selectExpr(
            "node", "anchor", "node AS label", "true AS was_split", "false AS is_copy"
        )
        tiles = self._tiles(singleton_labels, self._n_slices())
        partial_counts = tiles.applyInArrow(
            lambda tile: _count_tile_links(tile, percent), "node long, n long"
        )
        return partial_counts.groupBy("node").agg(F.sum("n").alias("n_linked"))

    def _diagonal_tiles(self, rows: DataFrame) -> GroupedData:
        """Group rows into diagonal tiles, slicing large anchor groups and packing small ones into shared tiles."""
        n_shared_tiles = rows.agg(self._n_slices()).first()[0] or 1
        anchors = rows.groupBy("anchor").agg(self._n_slices(), _most_typical_node())
        large_anchors, n_large = materialize_and_count(
            anchors.filter("n_slices > 1"), "large-anchors"
        )
        slice_cols = {"slice": _slice_id(F.col("n_slices")), "is_hub": F.lit(False)}
        assigned = lookup_join(rows, large_anchors.drop("node"), "anchor").withColumns(
            slice_cols
        )
        if n_large:
            assigned = assigned.unionByName(_select_hubs(rows, large_anchors))
        shared_tile_id = F.pmod(F.xxhash64("anchor"), F.lit(n_shared_tiles))
        tile_id = F.when(F.isnull("n_slices"), shared_tile_id).otherwise(
            F.xxhash64("anchor", "slice")
        )
        return assigned.withColumn("tile", tile_id).groupBy("tile")

    def _tiles(self, labels: DataFrame, n_slices: Column) -> GroupedData:
        """Group rows into tiles so that each linked pair with different labels is on opposite sides of exactly one."""
        candidates = settle(self._partner_families(labels), "partner-families")
        sides = settle(
            candidates.groupBy("family", "other").agg(n_slices.alias("n_slices")),
            "tile-sides",
        )
        opposite_sides = sides.selectExpr(
            "other AS family", "family AS other", "n_slices AS n_facing"
        )
        assigned = lookup_join(
            candidates,
            sides.join(opposite_sides, ["family", "other"]),
            ["family", "other"],
            "inner",
        )
        assigned = assigned.join(self.rows.drop("size", "anchor"), "node")
        assigned = assigned.withColumn(
            "facing", F.explode(F.sequence(F.lit(0), F.col("n_facing") - 1))
        )
        side_id = F.xxhash64("family", "other", _slice_id(F.col("n_slices")))
        opposite_id = F.xxhash64("other", "family", "facing")
        tile_cols = {
            "side": side_id,
            "left": F.least(side_id, opposite_id),
            "right": F.greatest(side_id, opposite_id),
        }
        return assigned.withColumns(tile_cols).groupBy("left", "right")

    def _partner_families(self, labels: DataFrame) -> DataFrame:
        """Return each row with its ``family`` and every ``other`` family where it may link to a different label.

        A family is the set of rows sharing an anchor, except that a large connected component forms its own
        family so that its rows need not be compared with each other.
        """
        deduplicated = labels.filter("NOT is_copy")
        large_components = (
            deduplicated.groupBy("label")
            .count()
            .filter(4 * F.col("count") > self.tile_rows)
        )
        family_id = F.xxhash64(
            "anchor", F.when(F.col("count").isNotNull(), F.col("label"))
        )
        members = lookup_join(deduplicated, large_components, "label").select(
            "node", "label", "was_split", family_id.alias("family")
        )

        # Two rows can overlap only from their rarest shared shingle onward. This caps the size of a matching
        # row at ``reach``, and rules out any match if that shingle lies beyond the prefix.
        prefix_expr = f"slice(columns, 1, size(columns) - ({self.percent} * size + 99) DIV 100 + 1)"
        prefixes = self.rows.selectExpr(
            "node", "size", "size(columns) AS n", f"{prefix_expr} AS prefix"
        )
        postings = (
            settle(prefixes.join(members, "node"), "prefixes")
            .selectExpr("*", "posexplode(prefix) AS (rank, column)")
            .withColumn(
                "reach",
                F.expr(f"(n - rank) * {100 + self.percent}L DIV {self.percent} - size"),
            )
            .drop("prefix", "rank", "n")
        )
        family_bounds = postings.groupBy("column", F.col("family").alias("other")).agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.expr("if(min(label) = max(label), min(label), NULL) AS only_label"),
        )
        return (
            lookup_join(postings, family_bounds, "column", "inner")
            .filter("least_size <= reach AND size <= most_reach")
            .filter("NOT (only_label <=> label) AND (was_split OR other <> family)")
            .select("node", "label", "size", "family", "other")
            .distinct()
        )

    def _n_slices(self) -> Column:
        effective_rows = F.greatest(F.count("*"), F.sum("size") / _SHINGLES_PER_ROW)
        return F.least(F.ceil(effective_rows / self.tile_rows), F.count("*")).alias(
            "n_slices"
        )


def _select_hubs(rows: DataFrame, large_anchors: DataFrame) -> DataFrame:
    """For each large anchor, replicate the most typical row containing that shingle to every slice.

    Variants of a text may all be linked to this hub without being linked to each other.
    """
    typical_rows = settle(
        rows.join(large_anchors, "node", "left_semi").drop("anchor"), "typical-rows"
    )
    hubs = (
        typical_rows.withColumn("anchor", F.explode("columns"))
        .groupBy("anchor")
        .agg(_most_typical_node())
    )
    slices = (
        large_anchors.drop("node")
        .join(hubs, "anchor")
        .selectExpr("*", "explode(sequence(0L, n_slices - 1)) AS slice")
    )
    return lookup_join(slices, typical_rows, "node", "inner").withColumn(
        "is_hub", F.lit(True)
    )


def _most_typical_node() -> Column:
    return F.max(F.struct("typicality", "node"))["node"].alias("node")


def _slice_id(n_slices: Column) -> Column:
    return F.pmod(F.xxhash64("node", n_slices), n_slices)


def _compute_adjacency(tile: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean matrices marking which row pairs are linked and which have identical shingle sets."""
    sizes = tile["size"].to_numpy()
    intersection = count_overlaps(tile["columns"])
    np.fill_diagonal(intersection, sizes)
    union = sizes[:, None] + sizes - intersection
    return 100 * intersection >= percent * union, intersection == union


def _select_representatives(
    adjacency: np.ndarray, is_hub: np.ndarray | bool = False
) -> np.ndarray:
    """Return each row's component representative: a hub if there is one, otherwise the highest-degree row."""
    representatives = np.full(len(adjacency), -1)
    for root in np.argsort(
        -adjacency.sum(axis=1) - is_hub * len(adjacency), kind="stable"
    ):
        frontier = [root] if representatives[root] < 0 else []
        while len(frontier):
            representatives[frontier] = root
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (representatives < 0)
            )
    return representatives


def _label_tile(tile: pa.Table, percent: int) -> pa.Table:
    (adjacency, is_same_set), is_hub = (
        _compute_adjacency(tile, percent),
        tile["is_hub"].to_numpy(),
    )
    return pa.table(
        {
            "node": tile["node"],
            "anchor": tile["anchor"],
            "label": tile["node"].take(_select_representatives(adjacency, is_hub)),
            "was_split": tile["n_slices"].is_valid(),
            "is_copy": (is_same_set & ~is_hub).argmax(axis=1) < np.arange(len(tile)),
        }
    ).filter(~is_hub)


def _link_tile(tile: pa.Table, percent: int) -> pa.Table:
    labels = tile["label"].to_numpy()
    merged_labels = labels[
        _select_representatives(
            _compute_adjacency(tile, percent)[0] | (labels[:, None] == labels)
        )
    ]
    _, first_indices = np.unique(labels, return_index=True)
    changed_indices = first_indices[
        merged_labels[first_indices] != labels[first_indices]
    ]
    return pa.table({"a": labels[changed_indices], "b": merged_labels[changed_indices]})


def _link_wide_tile(tile: pa.Table, percent: int) -> pa.Table:
    if len(tile) <= _STRIP_ROWS // 4:
        return _link_tile(tile, percent)
    tile, empty_links = tile.sort_by("side"), pa.table(
        {"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())}
    )
    return pa.concat_tables(
        [
            empty_links,
            *(
                _link_tile(tile.take(rows), percent)
                for rows in _iter_candidate_rows(tile, percent)
            ),
        ]
    )


def _iter_candidate_rows(tile: pa.Table, percent: int) -> Iterator[np.ndarray]:
    """For each pair of strips on opposite sides, yield the indices of rows whose overlap bound allows a new link."""
    (values, n_columns), sizes = (
        flatten_list_array(tile["columns"]),
        tile["size"].to_numpy(),
    )
    labels = tile["label"].to_numpy()
    sides = tile["side"].to_numpy()
    encoded = values.dictionary_encode()
    column_ids = encoded.indices.to_numpy()
    offsets = sizes_to_offsets(n_columns)
    width = min(
        len(encoded.dictionary), 4 * math.ceil(n_columns.mean()), _FOLDED_COLUMNS
    )
    # Linked rows overlap by at least the sum of their thresholds, which are lowered slightly to allow for rounding.
    thresholds = (sizes * (0.999 * percent / (100 + percent))).astype(np.float32)

    def hash_strip(strip: slice) -> np.ndarray:
        return folded_rows(
            column_ids[offsets[strip.start] : offsets[strip.stop]],
            n_columns[strip],
            width,
        )

    strips = list(
        iter_bounded_slices(
            n_columns.clip(min=_SHINGLES_PER_ROW // 4),
            _STRIP_ROWS * _SHINGLES_PER_ROW // 4,
        )
    )
    for index, left in enumerate(strips):
        right_strips = [
            right
            for right in strips[index:]
            if sides[0] == sides[-1] or sides[left][0] != sides[right][-1]
        ]
        left_matrix = hash_strip(left) if right_strips else None
        for right in right_strips:
            is_candidate = (
                left_matrix @ hash_strip(right).T - thresholds[right]
                >= thresholds[left, None]
            )
            if (
                is_candidate.any()
                and (
                    is_candidate := is_candidate & (labels[left, None] != labels[right])
                ).any()
            ):
                left_indices, right_indices = (
                    np.flatnonzero(is_candidate.any(axis)) for axis in (1, 0)
                )
                yield np.union1d(left.start + left_indices, right.start + right_indices)


def _count_tile_links(tile: pa.Table, percent: int) -> pa.Table:
    adjacency = _compute_adjacency(tile, percent)[0]
    sides = tile["side"].to_numpy()
    np.fill_diagonal(adjacency, False)
    if tile["left"][0] != tile["right"][0]:
        adjacency &= sides[:, None] != sides
    return pa.table({"node": tile["node"], "n": adjacency @ tile["copies"].to_numpy()})
