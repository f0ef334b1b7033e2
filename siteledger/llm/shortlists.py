"""Bounded top-k candidate lists, refined iteratively by graph construction and graph search.

Each row has an ``owner`` id and its vector, ``point``. It lists ``nodes`` by descending similarity
(``nearness``), and ``fresh`` holds the nodes that have not been expanded yet.

Similarity is the cosine minus one, computed in double precision. Unlike the raw cosine, this
value still distinguishes near-duplicates when stored in single precision.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.tasks import with_computed_columns
from siteledger.llm.vectors import to_list_array, to_padded_matrix
from siteledger.plans.scratch import materialize_with_metrics, release

CANDIDATES_SCHEMA = "owner bigint, nodes array<bigint>, nearness array<float>"

#: Sentinel below any valid similarity.
SIMILARITY_FLOOR = -3.0

_ENTRIES_PER_BATCH = 1 << 20


def init_shortlists(owners: DataFrame, seed_nodes: Column) -> DataFrame:
    """Create an empty shortlist for each owner, with ``seed_nodes`` to expand first."""
    return owners.select(
        "owner",
        "point",
        F.array().cast("array<bigint>").alias("nodes"),
        F.array().cast("array<float>").alias("nearness"),
        seed_nodes.alias("fresh"),
    )


def random_nodes(count: int, n_nodes: int) -> Column:
    """Deterministically sample ``count`` distinct nodes per owner, or all if there are fewer."""
    count = min(count, n_nodes)
    if not count:
        return F.array().cast("array<bigint>")

    def sample_stratum(stratum: Column) -> Column:
        start, stop = (
            F.floor((stratum.cast("bigint") + i) * n_nodes / count) for i in (0, 1)
        )
        return start + F.pmod(F.xxhash64("owner", stratum), stop - start)

    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), sample_stratum)


def entry_threshold(size: int) -> Column:
    """Return the similarity a candidate must exceed to enter a shortlist of ``size`` entries."""
    return F.coalesce(
        F.get("nearness", size - 1), F.lit(SIMILARITY_FLOOR).cast("float")
    )


def repartition_by_block(df: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each ``block`` to its own partition so that task sizes are predictable."""
    return df.repartitionById(n_blocks, "block")


def block_of(id_col: str, n_blocks: int) -> Column:
    """Return the ``block`` for a node or owner id."""
    return F.pmod(id_col, F.lit(n_blocks)).cast("int").alias("block")


def with_messages(
    shortlists: DataFrame, messages: DataFrame, n_blocks: int
) -> DataFrame:
    """Attach each owner's messages to its shortlist as the array ``mail``, in one shuffle.

    The caller must limit the number of messages per owner.
    """
    payloads = messages.select(
        "owner", F.struct(*messages.drop("owner").columns).alias("mail")
    )
    combined = shortlists.select("owner", F.struct("*").alias("list")).unionByName(
        payloads, allowMissingColumns=True
    )
    return (
        repartition_by_block(
            combined.select("*", block_of("owner", n_blocks)), n_blocks
        )
        .groupBy("block", "owner")
        .agg(
            F.first("list", ignorenulls=True).alias("list"),
            F.collect_list("mail").alias("mail"),
        )
        .select("list.*", "mail")
    )


def merge_candidates(
    shortlists: DataFrame, candidates: DataFrame, size: int, n_blocks: int
) -> tuple[DataFrame, int]:
    """Keep the top ``size`` distinct nodes per owner and count the newly added ones.

    The result is materialized and replaces ``shortlists``, so losing an executor costs at most
    one iteration.
    """
    combined = [
        F.concat(name, F.flatten(f"mail.{name}")) for name in ("nodes", "nearness")
    ]

    def merge_batch(
        nodes: pa.Array, scores: pa.Array, n_existing: pa.Array
    ) -> pa.Array:
        step = max(
            1, _ENTRIES_PER_BATCH // nodes.value_lengths().to_numpy().max(initial=1)
        )
        slices = (slice(start, start + step) for start in range(0, len(nodes), step))
        return pa.concat_arrays(
            [
                _select_top_entries(nodes[s], scores[s], n_existing[s], size)
                for s in slices
            ]
        )

    schema = "nodes array<bigint>, nearness array<float>, fresh array<bigint>"
    joined = with_messages(shortlists, candidates, n_blocks)
    merged = with_computed_columns(
        joined, merge_batch, schema, *combined, F.size("nodes")
    ).drop("mail")
    materialized, metrics = materialize_with_metrics(
        merged, n_fresh=F.sum(F.size("fresh"))
    )
    release(shortlists)
    return materialized, metrics["n_fresh"] or 0


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix of L2-normalized rows. Zero vectors stay zero."""
    matrix = to_padded_matrix(vectors).astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def to_stored_similarity(cosines: np.ndarray) -> np.ndarray:
    """Convert float64 cosines to the storage format: cosine minus one, as float32."""
    return (cosines - 1).astype(np.float32)


def _select_top_entries(
    nodes: pa.Array, scores: pa.Array, n_existing: pa.Array, size: int
) -> pa.StructArray:
    """Deduplicate each list and keep its top ``size`` entries.

    The first ``n_existing`` entries are already shortlisted and take precedence over duplicates.
    """
    nodes, scores = to_padded_matrix(nodes, fill=-1), to_padded_matrix(
        scores, fill=SIMILARITY_FLOOR
    )
    indices = np.argsort(nodes, axis=1, kind="stable")
    nodes, scores = (
        np.take_along_axis(values, indices, axis=1) for values in (nodes, scores)
    )
    scores[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = SIMILARITY_FLOOR
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :size]
    nodes, scores, indices = (
        np.take_along_axis(v, top_k, 1) for v in (nodes, scores, indices)
    )
    is_valid = scores > SIMILARITY_FLOOR
    is_new = is_valid & (indices >= n_existing.to_numpy()[:, None])
    fields = {
        "nodes": (nodes, is_valid),
        "nearness": (scores, is_valid),
        "fresh": (nodes, is_new),
    }
    columns = [
        to_list_array(values[mask], mask.sum(axis=1))
        for values, mask in fields.values()
    ]
    return pa.StructArray.from_arrays(columns, list(fields))
