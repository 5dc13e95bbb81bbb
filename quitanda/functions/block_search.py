"""Executor-side top-k inner product search: score a batch of persons against bounding boxes and product blocks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A search node is split in half until it has at most this many products.
LEAF_SIZE = 16

ENTRY_TYPE = pa.struct({"product_id": pa.string(), "score": pa.float64()})
RESULT_SCHEMA = pa.schema(
    {"person": pa.string(), "norm": pa.float64(), "best": pa.list_(ENTRY_TYPE)}
)


def _to_factor_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(table["factors"])
        .to_numpy()
        .astype(np.float64)
        .reshape(table.num_rows, -1)
    )


def find_candidate_cells(persons: pa.RecordBatch, cells: pa.Table) -> pa.RecordBatch:
    """Return one row per person and ``cell`` where the score upper bound exceeds the person's ``floor``.

    The bound is computed from the cell's maximum ``factors`` and maximum ``norm``.
    """
    norm_bounds = np.outer(persons["norm"].to_numpy(), cells["norm"].to_numpy())
    upper_bounds = np.minimum(
        _to_factor_matrix(persons) @ _to_factor_matrix(cells).T, norm_bounds
    )
    person_idx, cell_idx = np.nonzero(
        upper_bounds > persons["floor"].to_numpy()[:, None]
    )
    return persons.take(person_idx).append_column(
        "cell", cells["cell"].combine_chunks().take(cell_idx)
    )


def search(
    person_factors: np.ndarray,
    product_factors: np.ndarray,
    thresholds: np.ndarray,
    excluded: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each person's top ``k`` scores above their threshold, the product indices, and the number of pairs scored.

    ``product_factors`` must be sorted by descending norm. ``excluded`` holds the sorted pairs to skip, encoded as
    ``product_idx * n_persons + person_idx``. Products are searched in buckets of doubling size, each split recursively
    along the factor with the widest range. A node is pruned for a person as soon as the upper bound from its maximum
    norm or its bounding box cannot improve their top ``k``.
    """
    person_norms = np.linalg.norm(person_factors, axis=1)
    product_norms = np.linalg.norm(product_factors, axis=1)
    top_scores = np.repeat(thresholds[:, None], k, axis=1)
    top_idx = np.full((len(person_factors), k), -1)
    excluded = np.append(excluded, -1)
    all_persons = np.arange(len(person_factors))
    n_scored = 0
    buckets = np.split(
        np.arange(len(product_factors)),
        LEAF_SIZE << np.arange(len(product_factors).bit_length()),
    )
    stack = [(bucket, all_persons) for bucket in reversed(buckets) if len(bucket)]
    while stack:
        node, active = stack.pop()
        active = active[
            person_norms[active] * product_norms[node].max() > top_scores[active, 0]
        ]
        active = active[
            person_factors[active] @ product_factors[node].max(axis=0)
            > top_scores[active, 0]
        ]
        if len(active) and len(node) > LEAF_SIZE:
            ordered = node[
                np.argsort(
                    product_factors[
                        node, np.ptp(product_factors[node], axis=0).argmax()
                    ],
                    kind="stable",
                )
            ]
            stack += [(child, active) for child in np.array_split(ordered, 2)]
        elif len(active):
            scores = person_factors[active] @ product_factors[node].T
            pairs = node[:, None] * len(person_factors) + active
            scores[(excluded[np.searchsorted(excluded[:-1], pairs)] == pairs).T] = (
                -np.inf
            )
            n_scored += scores.size
            improves = scores.max(axis=1) > top_scores[active, 0]
            active = active[improves]
            merged = np.hstack([top_scores[active], scores[improves]])
            # argpartition leaves the lowest of the top-k scores in the first column.
            selected = np.argpartition(merged, -k, axis=1)[:, -k:]
            top_idx[active] = np.take_along_axis(
                np.hstack([top_idx[active], np.tile(node, (len(active), 1))]),
                selected,
                axis=1,
            )
            top_scores[active] = np.take_along_axis(merged, selected, axis=1)
    order = np.lexsort((top_idx, -top_scores))
    return (
        np.take_along_axis(top_scores, order, axis=1),
        np.take_along_axis(top_idx, order, axis=1),
        n_scored,
    )


def find_top_products_in_block(
    persons: pa.Table, products: pa.Table, k: int
) -> pa.Table:
    """Return up to ``k`` products per person in ``best``, scoring above ``floor`` and excluding ``owned`` products."""
    if not persons.num_rows or not products.num_rows:
        return RESULT_SCHEMA.empty_table()
    products = products.sort_by([("norm", "descending"), ("product_id", "ascending")])
    product_ids = products["product_id"].combine_chunks()
    owned = persons["owned"].combine_chunks()
    owned_idx = (
        pc.index_in(pc.list_flatten(owned), product_ids).to_numpy().astype(np.int64)
    )
    excluded = np.sort(
        owned_idx * persons.num_rows + pc.list_parent_indices(owned).to_numpy()
    )
    thresholds = persons["floor"].to_numpy()
    top_scores, top_idx, _ = search(
        _to_factor_matrix(persons), _to_factor_matrix(products), thresholds, excluded, k
    )
    is_found = top_scores > thresholds[:, None]
    entries = pa.StructArray.from_arrays(
        [product_ids.take(top_idx[is_found]), top_scores[is_found]],
        fields=list(ENTRY_TYPE),
    )
    top_products = pa.ListArray.from_arrays(
        np.append(0, is_found.sum(axis=1).cumsum()), entries
    )
    return pa.table(
        [persons["person"], persons["norm"], top_products], schema=RESULT_SCHEMA
    )
