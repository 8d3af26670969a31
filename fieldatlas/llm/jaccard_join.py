"""Cluster near-duplicate documents with an exact Jaccard join on word n-grams (shingles).

1. Collapse exact duplicates, and prune texts with too many unique shingles to match any other text.
   A fixed-rate sample of the shingles is enough to prove this for most texts.
2. Sort the remaining texts' shingles in one global order, rarest first, for prefix filtering: two
   similar sets must share a shingle in their short prefixes (Chaudhuri, Ganti and Kaushik, 2006).
3. Assign each shingle to the *block* of the first text that contains it, and replicate each set to
   the blocks of its prefix. Near duplicates are then compared in a few blocks, not once per shingle.
4. Index each block's sets in a trie and probe it with every set in the block (see `set_trie`).
5. Split blocks that are too large for one task into parts. Adjacent parts are joined first, which
   connects a large cluster of near duplicates in linear time. After that, only sets outside the
   block's largest component still need to be joined with all parts.

Tasks emit the edges of spanning stars, never all matching pairs. Shingles are compared by their
64-bit hashes.
"""

from __future__ import annotations

import itertools
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.llm.arrays import (
    RaggedArray,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    ranges,
    hash_row_ngrams,
    find_runs,
)
from fieldatlas.llm.copies import Corpus, get_shared_fingerprints
from fieldatlas.llm.documents import (
    DOC_KEY,
    join_columns,
    make_temp_column_names,
    doc_key_columns,
)
from fieldatlas.llm.set_trie import SetFamily
from fieldatlas.llm.tasks import (
    Batches,
    map_chunks,
    map_partitions,
    align_batches_to_groups,
)
from fieldatlas.llm.texts import (
    factorize,
    to_list_array,
    from_list_array,
    to_utf8_bytes,
    words,
)
from fieldatlas.operators.graph import components
from fieldatlas.operators.joins import lookup
from fieldatlas.storage import Workspace, compact_partitions

# A set can still match if up to 1 - threshold of its shingles are unique to it. The fingerprint
# sampling rate is this multiple of that fraction.
_FINGERPRINTS_PER_SLACK = Fraction(7, 4)

# Fixed per-set overhead added to its shingle count, which bounds the number of sets in a part.
_SET_WEIGHT = 256

_LINKS_SCHEMA = "source long, target long, n_links long"


def near_duplicates(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    shingles_per_part: int = 1 << 19,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest id in the document's connected component.

    A document's shingles are its distinct n-grams of `n_words` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least `threshold`. `count_links` also adds `n_links`, the
    number of other rows linked to each row, which takes time quadratic in the size of a
    near-duplicate cluster. `shingles_per_part` sets the size of each trie; it never affects the
    result.

    A null text, or one without words, has no shingles and no links. Null ids sort last, so
    `component_id` is null only if every id in the component is null. Different texts with the same
    id are separate documents. Each input row is returned once; conflicting columns are replaced.
    """
    clusters = _cluster_documents(
        docs, n_words, threshold, count_links, shingles_per_part
    )
    return join_columns(docs, clusters.drop("is_first"), doc_key_columns())


def drop_near_duplicates(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    shingles_per_part: int = 1 << 19,
) -> DataFrame:
    """Keep one unchanged row per `near_duplicates` component: the one with the smallest id."""
    temp_names = make_temp_column_names(DOC_KEY)
    join_keys = list(temp_names.values())
    first_docs = _cluster_documents(
        docs, n_words, threshold, False, shingles_per_part
    ).filter("is_first")
    keyed_df = docs.withColumns(
        {temp_names[name]: column for name, column in doc_key_columns().items()}
    )
    keys_to_keep = first_docs.select(*DOC_KEY).withColumnsRenamed(temp_names)
    return (
        keyed_df.dropDuplicates(join_keys)
        .join(keys_to_keep, join_keys, "left_semi")
        .drop(*join_keys)
    )


def shingles(texts: pa.Array, n_words: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text, in ascending order."""
    word_hashes = words(to_utf8_bytes(pc.ascii_lower(texts))).hashed()
    ngrams = hash_row_ngrams(word_hashes, n_words)
    is_short = (word_hashes.lengths > 0) & (word_hashes.lengths < n_words)
    lengths = word_hashes.lengths[is_short]
    positional_hashes = word_hashes.values[
        ranges(word_hashes.offsets[:-1][is_short], lengths)
    ]
    positional_hashes = mix64(positional_hashes + ranges(0, lengths).view(np.uint64))
    short_text_hashes = mix64(
        np.add.reduceat(positional_hashes, lengths_to_offsets(lengths)[:-1])
    )
    hashes = RaggedArray(
        np.insert(ngrams.values, ngrams.offsets[:-1][is_short], short_text_hashes),
        lengths_to_offsets(ngrams.lengths + is_short),
    )
    for start, stop in itertools.pairwise(hashes.offsets.tolist()):
        hashes.values[start:stop].sort()
    return _filter_values(hashes, run_start_mask(hashes.rows, hashes.values))


def _filter_values(array: RaggedArray, mask: np.ndarray) -> RaggedArray:
    return RaggedArray(array.values[mask], lengths_to_offsets(mask)[array.offsets])


def _cluster_documents(
    docs: DataFrame,
    n_words: int,
    threshold: float,
    count_links: bool,
    shingles_per_part: int,
) -> DataFrame:
    """Return one row per document: `DOC_KEY`, the `near_duplicates` columns, and `is_first`."""
    if not 0 < threshold <= 1 or n_words < 1:
        raise ValueError("Shingles need a word, and the threshold must lie in (0, 1]")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        corpus = Corpus(docs, workspace)
        sets = workspace.store(
            _build_candidate_sets(corpus, n_words, exact_threshold), "sets"
        )
        members = workspace.store(
            _assign_prefix_blocks(sets, corpus, exact_threshold, workspace), "members"
        )
        roots, links = _BlockJoin(
            members, exact_threshold, shingles_per_part, workspace
        ).run(count_links)

        texts = corpus.texts.join(
            sets.select("text_id", "n_shingles").distinct(), "text_id"
        )
        if count_links:
            links_by_text = links.groupBy(F.col("source").alias("text_id"))
            texts = texts.join(
                links_by_text.agg(F.sum("n_links").alias("n")), "text_id", "left"
            )
        texts = workspace.store(compact_partitions(_with_roots(texts, roots)), "roots")
        first_docs = texts.groupBy("root").agg(
            F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
        )
        labels = lookup(texts.drop(*DOC_KEY, "doc_id"), first_docs, ["root"])

        is_empty = F.col("n_shingles") == 0
        first = F.when(is_empty, F.struct(*DOC_KEY, "doc_id")).otherwise(F.col("first"))
        new_columns = {
            "component_id": first["doc_id"],
            "is_first": (first["rank"] == F.col("rank"))
            & (first["owner"] == F.col("owner")),
        }
        if count_links:
            n_linked_rows = F.col("n_rows") - 1 + F.coalesce("n", F.lit(0))
            new_columns["n_links"] = F.when(is_empty, 0).otherwise(n_linked_rows)
        clusters = lookup(corpus.rows.distinct(), labels, ["digest"]).withColumns(
            new_columns
        )
        return workspace.keep(
            compact_partitions(clusters.select(*DOC_KEY, "n_shingles", *new_columns))
        )


def _min_overlap(size: np.ndarray | Column, threshold: Fraction) -> np.ndarray | Column:
    """Return the minimum overlap a set needs with any match: `ceil(threshold * size)`."""
    scaled = size * threshold.numerator + (threshold.denominator - 1)
    return (scaled - scaled % threshold.denominator) / threshold.denominator


def _build_candidate_sets(
    corpus: Corpus, n_words: int, threshold: Fraction
) -> DataFrame:
    """Return each text's `n_shingles` and `shingles`, left empty for texts that cannot match."""
    max_hash = np.uint64(
        min(1, _FINGERPRINTS_PER_SLACK * (1 - threshold)) * (2**64 - 1)
    )

    def sample_fingerprints(texts: pa.Array) -> RaggedArray:
        hashes = shingles(texts, n_words)
        return _filter_values(hashes, hashes.values <= max_hash)

    def prune_candidates(chunk: pa.RecordBatch) -> dict:
        hashes = shingles(chunk["text"], n_words)
        n_unshared = (
            _filter_values(hashes, hashes.values <= max_hash).lengths
            - get_shared_fingerprints(chunk).lengths
        )
        is_candidate = hashes.lengths - n_unshared >= _min_overlap(
            hashes.lengths, threshold
        )
        candidates = _filter_values(hashes, np.repeat(is_candidate, hashes.lengths))
        return {
            "text_id": chunk["text_id"],
            "n_shingles": hashes.lengths,
            "shingles": to_list_array(
                RaggedArray(candidates.values.view(np.int64), candidates.offsets)
            ),
        }

    schema = "text_id long, n_shingles long, shingles array<long>"
    return map_chunks(
        corpus.with_shared_marks(sample_fingerprints, "left"), prune_candidates, schema
    )


def _assign_prefix_blocks(
    sets: DataFrame, corpus: Corpus, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return one row per set and `block` of its prefix.

    Shingles are sorted in the global order, and those unique to the set are dropped. `led` holds
    the prefix positions of the shingles that belong to the block.
    """
    candidates = sets.filter(F.size("shingles") > 0).dropDuplicates(["text_id"])
    postings = candidates.select(
        "text_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"), F.min("text_id").alias("block")
    )
    shared = workspace.store(
        compact_partitions(frequencies.filter(F.col("frequency") > 1)), "frequencies"
    )
    sorted_shingles = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle", "block"))
    )
    slack = F.size("ordered") - _min_overlap(F.col("n_shingles"), threshold).cast("int")
    positions = F.sequence(F.lit(0), F.size("blocks") - 1)
    return (
        lookup(postings, shared, ["shingle"])
        .groupBy("text_id", "n_shingles")
        .agg(sorted_shingles.alias("ordered"))
        .filter(slack >= 0)
        .select(
            "text_id",
            "n_shingles",
            F.col("ordered.shingle").alias("shingles"),
            F.col("ordered.frequency").alias("frequencies"),
            F.slice("ordered.block", 1, slack + 1).alias("blocks"),
        )
        .join(corpus.texts.select("text_id", "n_rows"), "text_id")
        .withColumn("block", F.explode(F.array_distinct("blocks")))
        .withColumn(
            "led",
            F.filter(positions, lambda pos: F.get("blocks", pos) == F.col("block")),
        )
        .withColumn("weight", F.size("shingles") + _SET_WEIGHT)
        .drop("blocks")
    )


def _with_roots(texts: DataFrame, roots: DataFrame) -> DataFrame:
    joined_df = texts.join(
        roots.withColumnRenamed("node", "text_id"), "text_id", "left"
    )
    return joined_df.withColumn("root", F.coalesce("root", "text_id"))


class _BlockJoin:
    """Self-joins the sets in each block, split into cells that each cover one or two parts."""

    def __init__(
        self,
        members: DataFrame,
        threshold: Fraction,
        shingles_per_part: int,
        workspace: Workspace,
    ) -> None:
        self._members = members
        self._threshold = threshold
        self._work = workspace
        self._part_shingles = shingles_per_part

    def run(self, count_links: bool) -> tuple[DataFrame, DataFrame]:
        """Return the `root` of each linked `node`, and the links, counted only if `count_links`."""
        sizes = self._members.groupBy("block").agg(
            F.count("*").alias("n_sets"),
            self._n_parts(F.sum("weight")).alias("n_parts"),
        )
        sizes = self._work.store(
            compact_partitions(sizes.filter(F.col("n_sets") > 1)), "blocks"
        )
        partitioned = lookup(self._members, sizes, ["block"]).withColumn(
            "part", _hash_partition_id("n_parts")
        )
        part = F.col("part")
        radius = F.col("n_parts") if count_links else 1
        bounds = F.greatest(part - radius, F.lit(0)), F.least(
            part + radius, F.col("n_parts") - 1
        )
        links = self._links(partitioned, F.sequence(*bounds), count_links)
        roots = components(links)

        large_blocks = sizes.filter(F.col("n_parts") > 2).select("block")
        if count_links or large_blocks.isEmpty():
            return roots, links
        extra_links = self._join_outsiders(
            lookup(self._members, large_blocks, ["block"]), roots
        )
        if extra_links is None:
            return roots, links
        return (
            components(
                roots.toDF("source", "target").union(extra_links.drop("n_links"))
            ),
            links,
        )

    def _join_outsiders(self, members: DataFrame, roots: DataFrame) -> DataFrame | None:
        """Return links for sets outside their block's largest component, or None if no such sets.

        These sets are assigned to the lowest-numbered parts.
        """
        labelled = _with_roots(members, roots)
        weights = labelled.groupBy("block", "root").agg(F.sum("weight").alias("weight"))
        splits = weights.groupBy("block").agg(
            F.max(F.struct("weight", "root"))["root"].alias("main"),
            self._n_parts(F.max("weight")).alias("n_inner"),
            self._n_parts(F.sum("weight") - F.max("weight")).alias("n_outer"),
        )
        splits = self._work.store(
            compact_partitions(splits.filter(F.col("n_outer") > 0)), "outsiders"
        )
        if splits.isEmpty():
            return None
        in_largest = F.col("root") == F.col("main")
        n_outer = F.col("n_outer")
        part = F.when(in_largest, n_outer + _hash_partition_id("n_inner")).otherwise(
            _hash_partition_id("n_outer")
        )
        n_parts_to_join = F.when(in_largest, n_outer).otherwise(
            n_outer + F.col("n_inner")
        )
        partitioned = lookup(labelled, splits, ["block"]).withColumn("part", part)
        return self._links(
            partitioned, F.sequence(F.lit(0), n_parts_to_join - 1), count_links=False
        )

    def _n_parts(self, weight: Column) -> Column:
        return F.ceil(weight / self._part_shingles)

    def _links(
        self, partitioned: DataFrame, parts_to_join: Column, count_links: bool
    ) -> DataFrame:
        threshold = self._threshold
        cell_key = ("block", "low", "high")
        cells = (
            partitioned.withColumn("other", F.explode(parts_to_join))
            .withColumns(
                {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
            )
            .repartition(*cell_key)
            .sortWithinPartitions(*cell_key, "part", "text_id")
        )

        def join_cells(batches: Batches):
            for batch in align_batches_to_groups(batches, *cell_key):
                starts, lengths = find_runs(
                    *(batch[name].to_numpy() for name in cell_key)
                )
                links = [
                    _join_cell(batch.slice(start, length), threshold, count_links)
                    for start, length in zip(starts, lengths, strict=True)
                ]
                yield dict(
                    zip(("source", "target", "n_links"), np.hstack(links), strict=True)
                )

        return self._work.store(
            map_partitions(cells, join_cells, _LINKS_SCHEMA), "links"
        )


def _hash_partition_id(n_parts_col: str) -> Column:
    return F.pmod(F.xxhash64("block", "text_id"), F.col(n_parts_col))


def _join_cell(
    cell: pa.RecordBatch, threshold: Fraction, count_links: bool
) -> np.ndarray:
    """Build a trie from the cell's `high` part and probe it with the `low` part.

    Returns an array with three rows: each text's id, the smallest id it is connected to within the
    cell, and the number of rows it is linked to. To avoid double counting, a pair is counted only
    in the block of its first common shingle.
    """
    shingle_sets = from_list_array(cell["shingles"])
    distinct, codes = factorize(shingle_sets.values)
    frequencies = np.empty(len(distinct), np.int64)
    frequencies[codes] = cell["frequencies"].flatten().to_numpy()
    ranks = np.argsort(np.lexsort((distinct, frequencies)))[codes]
    family = SetFamily(
        np.split(ranks, shingle_sets.offsets[1:-1]), cell["n_shingles"].to_numpy()
    )

    prefix_positions = from_list_array(cell["led"])
    in_block = np.zeros(len(distinct), bool)
    in_block[
        ranks[shingle_sets.offsets[prefix_positions.rows] + prefix_positions.values]
    ] = True

    ids, parts, n_rows = (
        cell[name].to_numpy() for name in ("text_id", "part", "n_rows")
    )
    probes, indexed = (
        np.flatnonzero(parts == cell[side].to_numpy()) for side in ("low", "high")
    )
    labels = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    matches = (
        family.similar(family.trie(indexed), probes, threshold) if len(indexed) else ()
    )
    for probe, neighbours in matches:
        labels_to_merge = np.append(labels[neighbours], labels[probe])
        if labels_to_merge.min() < labels_to_merge.max():
            labels[np.isin(labels, np.unique(labels_to_merge))] = labels_to_merge.min()
        if count_links:
            neighbours = neighbours[in_block[family.first_common(probe, neighbours)]]
            n_links[probe] += n_rows[neighbours].sum()
            n_links[neighbours] += n_rows[probe]
    return np.array([ids, labels, n_links])
