"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerloom.llm import partenum
from ledgerloom.llm.batches import Columns, Ragged, contiguous, map_groups, map_slices
from ledgerloom.llm.components import find_connected_components, to_star_edges
from ledgerloom.llm.documents import select_texts
from ledgerloom.llm.partenum import Signatures
from ledgerloom.llm.tally import Shards, Tally
from ledgerloom.llm.venues import partition_into_tiles, find_cores, grow_cores
from ledgerloom.llm.words import TokenizedTexts
from ledgerloom.operators.costly import spread
from ledgerloom.operators.grouped import lookup
from ledgerloom.workspace import settled, spooled

_MEMBERS = "doc_id BIGINT, n_bytes BIGINT, n_shingles BIGINT, set_key BINARY"
_CANDIDATES = (
    "doc_id BIGINT, set_key BINARY, n_copies BIGINT, shingles ARRAY<BIGINT>, "
    "venues ARRAY<BIGINT>, is_crowded BOOLEAN"
)
_VERIFIED = "node BIGINT, parent BIGINT, set_key BINARY, n_similar BIGINT"

_MATRIX_CELLS = 2**21
_SECOND_FINENESS = 4


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: Fraction = Fraction(8, 10),
    skew_threshold: int = 64,
    block_rows: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``component_id`` and ``n_links``.

    Each document becomes a set of ``shingle_words``-word shingles, with ASCII letters lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    ``n_links`` counts the other rows linked directly. All links are found, but the pairs are not
    returned. Disabling ``count_links`` omits ``n_links`` and makes large clusters cheaper.

    Null or blank texts have no links. Rows with a null id have no links and a null component. Every
    input row produces an output row. Rows sharing an id are treated as one document, which can be
    linked through any of its texts. Texts are never truncated. Other columns are ignored. Empty
    input produces empty output.

    1. Deduplicate identical shingle sets.
    2. Count the PartEnum signatures of all sets and apply prefix filtering: each set skips as many
       of its most frequent signatures as it safely can, leaving most sets with no shared signature.
    3. Assign the remaining sets to buckets (``venues``), keyed by the first document that has each
       retained signature. A signature shared by more than ``skew_threshold`` sets is not selective
       (it is empty or all boilerplate), so those sets get new signatures from a finer partitioning
       and retain the rarest.
    4. Group the sets close to the first set of a large bucket into a *core*. Links within a core
       follow from that one comparison, which avoids quadratic cost on clusters of near-duplicates.
       Without ``count_links``, looser clusters are then iteratively contracted into cores too.
    5. Verify all other pairs in each bucket by matrix multiplication, in blocks of about
       ``block_rows`` rows. Tasks emit only link counts and spanning edges.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    threshold = Fraction(threshold).limit_denominator(10_000)
    shingled_docs = spooled(
        _shingle_documents(select_texts(spread(docs)), shingle_words)
    )
    distinct_sets = spooled(
        shingled_docs.where(F.col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"))
    )

    texts = select_texts(docs).where(F.col("doc_id").isNotNull())
    n_bytes = shingled_docs.agg(F.sum("n_bytes")).first()[0] or 0
    shards = Shards(
        texts.unionByName(distinct_sets, allowMissingColumns=True),
        F.col("doc_id"),
        n_bytes,
    )
    search = _SimilaritySearch(
        shingle_words, threshold, skew_threshold, shards.coarse_mask
    )
    signature_counts = shards.repeated(search.signatures)
    candidates = settled(shards.map(search.candidates, signature_counts, _CANDIDATES))
    candidates = _split_skewed_buckets(candidates, search)

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        return map_groups(tiles, ["venue", "low", "high"], search.verify, _VERIFIED)

    # Jaccard distance is a metric, so sets within half the maximum distance of a pivot are pairwise linked.
    core_threshold = (1 + threshold) / 2 if count_links else threshold
    cores = find_cores(candidates, core_threshold, block_rows)
    if not count_links:
        cores = grow_cores(candidates, cores, block_rows, verify_tiles)
    verified = settled(
        verify_tiles(partition_into_tiles(candidates, cores, block_rows))
    )
    results = _build_document_results(
        shingled_docs, distinct_sets, verified.unionByName(_infer_core_links(cores))
    )
    return results if count_links else results.drop("n_links")


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[Ragged, pa.Array]:
    """Return each text's shingle set and a 128-bit hash of that set."""
    sets = TokenizedTexts(pc.ascii_lower(texts)).shingle_sets(shingle_words)
    set_keys = [
        xxh3_128_digest(sets.values[start:end].tobytes())
        for start, end in pairwise(sets.offsets)
    ]
    return sets, pa.array(set_keys, pa.binary())


def _shingle_documents(texts: DataFrame, shingle_words: int) -> DataFrame:
    def summarize_batch(batch: pa.RecordBatch) -> Columns:
        sets, set_keys = _build_shingle_sets(batch["text"], shingle_words)
        is_valid = pc.and_(batch["doc_id"].is_valid(), pa.array(sets.sizes > 0))
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_shingles": sets.sizes,
            "set_key": pc.if_else(is_valid, set_keys, None),
        }

    return map_slices(texts, summarize_batch, _MEMBERS)


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side logic for generating candidates per shard and verifying them per tile."""

    shingle_words: int
    threshold: Fraction
    crowd: int
    mask: int

    def signatures(self, shard: pa.Table) -> Tally:
        representatives, sets = self._representatives(shard)
        signatures, rows = self._signatures(sets)
        return Tally.of(
            signatures.keys.values,
            representatives["doc_id"].to_numpy()[rows[signatures.keys.rows()]],
        )

    def candidates(self, shard: pa.Table, shared_keys: Tally) -> Columns:
        representatives, sets = self._representatives(shard)
        signatures, rows = self._signatures(sets)
        prefix_rows, prefix_keys = _select_prefix_keys(signatures, shared_keys)
        rows = rows[prefix_rows]
        is_selective = prefix_keys.counts <= self.crowd
        buckets = Ragged.from_rows(
            prefix_keys.firsts[is_selective], rows[is_selective], len(sets)
        ).distinct()
        is_skewed = np.bincount(rows[~is_selective], minlength=len(sets)) > 0
        is_candidate = is_skewed | (buckets.sizes > 0)
        return _table_to_columns(representatives.filter(is_candidate)) | {
            "shingles": sets.only(is_candidate).to_arrow(),
            "venues": buckets.only(is_candidate).to_arrow(),
            "is_crowded": is_skewed[is_candidate],
        }

    def finer_signatures(self, shard: pa.Table) -> Tally:
        signatures, rows = self._signatures(
            Ragged.from_arrow(shard["shingles"]), _SECOND_FINENESS
        )
        return Tally.of(
            signatures.keys.values,
            shard["doc_id"].to_numpy()[rows[signatures.keys.rows()]],
        )

    def disperse(self, shard: pa.Table, shared_keys: Tally) -> Columns:
        sets = Ragged.from_arrow(shard["shingles"])
        existing_buckets = Ragged.from_arrow(shard["venues"])
        signatures, rows = self._signatures(sets, _SECOND_FINENESS)
        prefix_rows, prefix_keys = _select_prefix_keys(signatures, shared_keys)
        buckets = Ragged.from_rows(
            np.concatenate([existing_buckets.values, prefix_keys.firsts]),
            np.concatenate([existing_buckets.rows(), rows[prefix_rows]]),
            len(sets),
        )
        return _table_to_columns(shard) | {"venues": buckets.distinct().to_arrow()}

    def verify(self, tile: pa.Table) -> Columns:
        """Find a tile's links, excluding those within a core. Pairs count only in their first shared bucket."""
        sets = Ragged.from_arrow(tile["shingles"])
        buckets = Ragged.from_arrow(tile["venues"])
        intersection = _count_pairwise_overlaps(sets)
        union = sets.sizes[:, None] + sets.sizes - intersection
        adjacency = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        adjacency &= (
            _count_pairwise_overlaps(
                buckets.where(buckets.values < tile["venue"][0].as_py())
            )
            == 0
        )
        if tile["low"][0] != tile["high"][0]:
            blocks = tile["block"].to_numpy()
            adjacency &= blocks[:, None] != blocks
        cores = (
            contiguous(tile["core"])
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
        )
        adjacency &= (cores[:, None] != cores) | (cores < 0)
        np.fill_diagonal(adjacency, False)

        ids = tile["doc_id"].to_numpy()
        order = np.argsort(ids)
        parents = ids.copy()
        children, roots = to_star_edges(
            *np.nonzero(np.triu(adjacency[order][:, order]))
        )
        parents[order[children]] = ids[order[roots]]
        return {
            "node": ids,
            "parent": parents,
            "set_key": tile["set_key"],
            "n_similar": adjacency @ tile["n_copies"].to_numpy(),
        }

    def _representatives(self, shard: pa.Table) -> tuple[pa.Table, Ragged]:
        """Return this shard's representatives (lowest id per distinct set) and their sets, in matching order."""
        representatives = shard.filter(shard["text"].is_null())
        texts = (
            shard["text"]
            .filter(pc.is_in(shard["doc_id"], representatives["doc_id"]))
            .drop_null()
        )
        sets, set_keys = _build_shingle_sets(texts, self.shingle_words)
        indices = pc.index_in(representatives["set_key"], set_keys)
        return representatives, Ragged.from_arrow(sets.to_arrow().take(indices))

    def _signatures(
        self, sets: Ragged, granularity: int = 1
    ) -> tuple[Signatures, np.ndarray]:
        """Return one row of signatures per set and band, along with each row's set index."""
        bands = partenum.signatures(sets, self.threshold, granularity)
        keys = Ragged(
            np.concatenate([band.keys.values for band in bands]) & self.mask,
            np.concatenate([band.keys.sizes for band in bands]),
        )
        n_shared = np.concatenate([band.n_shared for band in bands])
        return Signatures(keys, n_shared), np.tile(np.arange(len(sets)), len(bands))


def _table_to_columns(table: pa.Table) -> dict[str, pa.ChunkedArray]:
    return dict(zip(table.column_names, table.columns, strict=True))


def _select_prefix_keys(
    signatures: Signatures, shared_keys: Tally
) -> tuple[np.ndarray, Tally]:
    """Apply prefix filtering and return the row indices and entries of the shared keys to probe.

    Rows that share n keys still share at least one after each skips its n - 1 most frequent keys.
    """
    found, entries = shared_keys.find(signatures.keys.values)
    rows = signatures.keys.rows()[found]
    order = np.lexsort((entries.keys, -entries.counts, rows))
    by_row = Ragged(order, np.bincount(rows, minlength=len(signatures.keys)))
    prefix_idx = order[by_row.places() >= signatures.n_shared[rows] - 1]
    return rows[prefix_idx], entries.take(prefix_idx)


def _count_pairwise_overlaps(sets: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    _, codes, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    rows = sets.rows()[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
    n_columns = np.count_nonzero(counts > 1)
    chunk_width = max(_MATRIX_CELLS // len(sets), 1)
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros(
            (len(sets), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _split_skewed_buckets(
    candidates: DataFrame, search: _SimilaritySearch
) -> DataFrame:
    """Assign candidates with skewed signatures to buckets by their rarest finer-grained signatures."""
    skewed = candidates.where("is_crowded")
    n_shingles = skewed.agg(F.sum(F.size("shingles"))).first()[0]
    if not n_shingles:
        return candidates
    shards = Shards(skewed, F.col("set_key"), 4 * _SECOND_FINENESS * n_shingles)
    signature_counts = shards.repeated(search.finer_signatures)
    rebucketed = settled(shards.map(search.disperse, signature_counts, _CANDIDATES))
    return candidates.where(~F.col("is_crowded")).union(rebucketed)


def _infer_core_links(cores: DataFrame) -> DataFrame:
    """Derive the edges and link counts within each core without pairwise verification."""
    sizes = cores.groupBy("core").agg(F.sum("n_copies").alias("n_rows"))
    return lookup(cores, sizes, ["core"], "inner").select(
        F.col("doc_id").alias("node"),
        F.col("pivot_id").alias("parent"),
        "set_key",
        (F.col("n_rows") - F.col("n_copies")).alias("n_similar"),
    )


def _build_document_results(
    shingled_docs: DataFrame, distinct_sets: DataFrame, verified: DataFrame
) -> DataFrame:
    similar_counts = verified.groupBy("set_key").agg(
        F.sum("n_similar").alias("n_similar")
    )
    n_links = F.col("n_copies") - 1 + F.coalesce("n_similar", F.lit(0))
    distinct_sets = distinct_sets.join(similar_counts, "set_key", "left").select(
        "set_key", F.col("doc_id").alias("first_copy"), n_links.alias("n_links")
    )
    shingled_docs = spooled(
        lookup(shingled_docs, distinct_sets, ["set_key"]).drop("set_key", "n_bytes")
    )
    edges = verified.select("node", "parent").union(
        shingled_docs.select("doc_id", "first_copy")
    )
    roots = find_connected_components(edges.where(F.col("node") > F.col("parent")))
    return lookup(shingled_docs, roots.toDF("doc_id", "root"), ["doc_id"]).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
