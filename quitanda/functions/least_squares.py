"""Executor-side alternating least squares (ALS): solve one block of ids and build messages for the next step.

An equation is the factor vector of a rating's counterpart (``other``), followed by the rating. An id's factors are
computed from the sum of the outer products of its equations, so these can arrive in any order from any number of tasks.

Each block stores its own ratings, so it needs each counterpart's factors only once. They arrive in ``messages``, one
per source block, with the senders' ``ids`` and their flattened factors as ``values``. A message with ``is_reduced`` set
holds complete equations and their destination ids instead. Dividing an id by the number of blocks gives its dense id as
the quotient and its home block as the remainder.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "is_reduced": pa.bool_(),
        "ids": pa.list_(pa.int64()),
        "values": pa.list_(pa.float64()),
    }
)
PACKED_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "is_reduced": pa.bool_(),
        "ids": pa.binary(),
        "values": pa.binary(),
    }
)
FACTOR_SCHEMA = pa.schema({"dense_id": pa.int32(), "factors": pa.list_(pa.float32())})
# Number of ids solved per batch, chosen so that their matrices fit in the CPU cache.
_BATCH_SIZE = 1_024
_TOLERANCE = 1e-12


def solve_nnls(grams: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Find the ``x >= 0`` that minimises ``x'Gx / 2 - t'x`` for each positive definite ``G`` and target ``t``.

    Uses block principal pivoting (Kim and Park, 2011): all variables that violate the optimality conditions are swapped
    between the free and active sets at once. If progress stalls, only the last is swapped, which ensures termination.
    """
    n_problems, size = targets.shape
    solutions = np.zeros((n_problems, size))
    is_free = np.ones((n_problems, size), bool)
    min_infeasible = np.full(n_problems, size + 1)
    retries_left = np.zeros(n_problems, int)
    unsolved = np.arange(n_problems)
    while len(unsolved):
        gram = grams[unsolved]
        target = targets[unsolved]
        free = is_free[unsolved]
        restricted = np.where(free[:, :, None] & free[:, None, :], gram, np.eye(size))
        x = np.linalg.solve(restricted, (target * free)[:, :, None])
        gradient = (gram @ x)[:, :, 0] - target
        is_infeasible = np.where(
            free,
            x[:, :, 0] < 0,
            gradient < -_TOLERANCE * np.abs(target).max(axis=1, keepdims=True),
        )
        solutions[unsolved] = x[:, :, 0]
        n_infeasible = is_infeasible.sum(axis=1)
        retries_left[unsolved] = np.where(
            n_infeasible < min_infeasible[unsolved], 3, retries_left[unsolved] - 1
        )
        min_infeasible[unsolved] = np.minimum(min_infeasible[unsolved], n_infeasible)
        is_last = is_infeasible.cumsum(axis=1) == n_infeasible[:, None]
        is_free[unsolved] ^= is_infeasible & (
            is_last | (retries_left[unsolved] >= 0)[:, None]
        )
        unsolved = unsolved[n_infeasible > 0]
    return solutions


def init_factor_messages(ratings: pa.Table, size: int, blocks: int) -> pa.Table:
    """Build the initial messages, giving each id a unit vector of ``size`` positive factors seeded by its ``draw``."""
    ids, first_idx = np.unique(ratings["id"].to_numpy(), return_index=True)
    # ``draw`` is a 64-bit hash, so its products with large odd numbers are effectively independent.
    multipliers = (
        np.random.default_rng(0).integers(2**63, size=size, dtype=np.uint64) * 2 + 1
    )
    factors = 1 + (
        ratings["draw"].to_numpy()[first_idx].view(np.uint64)[:, None] * multipliers
    ).astype(np.float64)
    factors /= np.linalg.norm(factors, axis=1, keepdims=True)
    return build_factor_messages(
        _build_messages(ratings["block"].to_numpy()[first_idx], ids, factors),
        ratings,
        size,
        blocks,
    )


def solve_block(
    messages: pa.Table, ratings: pa.Table, size: int, regularisation: float
) -> pa.Table:
    """Solve one block and return its sorted ids and their factors as a message addressed to the same block.

    An id's regularisation scales with its rating count (Zhou et al., 2008). Equations are built one batch at a time.
    """
    owner_ids = ratings["id"].to_numpy()
    ids, first_idx = np.unique(owner_ids, return_index=True)
    penalties = regularisation * ratings["ratings"].to_numpy()[first_idx]
    sender_ids, coefficients = _read_messages(
        messages.filter(pc.invert(messages["is_reduced"])), size
    )
    split_ids, reduced = _read_messages(
        messages.filter(messages["is_reduced"]), size + 1
    )
    is_unsplit = ~np.isin(owner_ids, split_ids)
    is_local = np.isin(split_ids, ids)
    sender_order = np.argsort(sender_ids)
    row_idx = sender_order[
        np.searchsorted(
            sender_ids[sender_order], ratings["other"].to_numpy()[is_unsplit]
        )
    ]
    row_idx = np.append(row_idx, len(coefficients) + np.flatnonzero(is_local))
    coefficients = np.vstack([coefficients, reduced[:, :-1]])
    targets = np.append(ratings["rating"].to_numpy()[is_unsplit], reduced[is_local, -1])
    owner_ids = np.append(owner_ids[is_unsplit], split_ids[is_local])
    order = np.argsort(owner_ids, kind="stable")
    offsets = np.append(np.searchsorted(owner_ids[order], ids), len(order))
    factors = np.empty((len(ids), size))
    for batch_start in range(0, len(ids), _BATCH_SIZE):
        starts = offsets[batch_start : batch_start + _BATCH_SIZE + 1]
        batch = order[starts[0] : starts[-1]]
        equations = np.column_stack(
            [coefficients[row_idx[batch]], targets[batch]]
        ).T.copy()
        sums = np.stack(
            [
                np.add.reduceat(equations * column, starts[:-1] - starts[0], axis=1).T
                for column in equations[:-1]
            ],
            1,
        )
        ridge = penalties[batch_start : batch_start + _BATCH_SIZE, None, None] * np.eye(
            size
        )
        factors[batch_start : batch_start + _BATCH_SIZE] = solve_nnls(
            sums[:, :, :-1] + ridge, sums[:, :, -1]
        )
    return _build_messages(ratings["block"].to_numpy()[first_idx], ids, factors)


def build_factor_messages(
    solution: pa.Table, ratings: pa.Table, size: int, blocks: int
) -> pa.Table:
    """Build messages that send each solved id's factors once to every block holding one of its counterparts.

    A counterpart split across several blocks is solved in each of them. Its equations are first reduced by QR
    decomposition to a triangular matrix with the same sum of outer products, so only a few rows are sent to each block.
    """
    ids, factors = _read_messages(solution, size)
    ratings = ratings.sort_by("other")
    other_ids = ratings["other"].to_numpy().astype(np.int64)
    n_splits = ratings["other_pieces"].to_numpy()
    row_idx = np.searchsorted(ids, ratings["id"].to_numpy())
    targets = ratings["rating"].to_numpy()
    is_unsplit = n_splits == 1
    dst_blocks, send_idx = np.divmod(
        np.unique((other_ids % blocks * len(ids) + row_idx)[is_unsplit]), len(ids)
    )
    messages = [_build_messages(dst_blocks, ids[send_idx], factors[send_idx])]
    for other_id in np.unique(other_ids[~is_unsplit]):
        start, end = np.searchsorted(other_ids, [other_id, other_id + 1])
        reduced = np.linalg.qr(
            np.column_stack([factors[row_idx[start:end]], targets[start:end]]), mode="r"
        )
        dst_blocks = np.repeat(
            np.sort((other_id + np.arange(n_splits[start])) % blocks), len(reduced)
        )
        messages.append(
            _build_messages(
                dst_blocks,
                np.full(len(dst_blocks), other_id),
                np.tile(reduced, (n_splits[start], 1)),
                True,
            )
        )
    return pa.concat_tables(messages)


def get_owned_factors(
    solution: pa.Table, ratings: pa.Table, size: int, blocks: int
) -> pa.Table:
    """Return the factors of the solved ids whose first split is in this block."""
    ids, factors = _read_messages(solution, size)
    is_home = np.isin(ids, ratings.filter(ratings["is_home"])["id"].to_numpy())
    vectors = pa.ListArray.from_arrays(
        size * np.arange(is_home.sum() + 1), factors[is_home].astype(np.float32).ravel()
    )
    return pa.table([ids[is_home] // blocks, vectors], schema=FACTOR_SCHEMA)


def pack_messages(messages: pa.Table) -> pa.Table:
    """Apply byte stream split encoding to each list: the first bytes of all values, then the second bytes, and so on.

    The encoding is lossless, and the nearly identical high bytes form runs that compress well in a shuffle.
    """
    encoded = [
        [
            numbers.values.to_numpy().view(np.uint8).reshape(-1, 8).T.tobytes()
            for numbers in messages[column]
        ]
        for column in ("ids", "values")
    ]
    return pa.table(
        [messages["block"], messages["is_reduced"], *encoded],
        schema=PACKED_MESSAGE_SCHEMA,
    )


def unpack_messages(messages: pa.Table) -> pa.Table:
    """Decode messages encoded by ``pack_messages``."""
    decoded = [
        [
            np.frombuffer(data.as_buffer(), np.uint8)
            .reshape(8, -1)
            .T.ravel()
            .view(dtype)
            for data in messages[column]
        ]
        for column, dtype in (("ids", np.int64), ("values", np.float64))
    ]
    return pa.table(
        [messages["block"], messages["is_reduced"], *decoded], schema=MESSAGE_SCHEMA
    )


def _build_messages(
    dst_blocks: np.ndarray, ids: np.ndarray, rows: np.ndarray, is_reduced: bool = False
) -> pa.Table:
    """Build one message per distinct block in ``dst_blocks``, which must be sorted."""
    blocks, starts = np.unique(dst_blocks, return_index=True)
    offsets = np.append(starts, len(dst_blocks))
    id_lists = pa.ListArray.from_arrays(offsets, ids.astype(np.int64))
    values = pa.ListArray.from_arrays(rows.shape[1] * offsets, rows.ravel())
    return pa.table(
        [blocks, np.full(len(blocks), is_reduced), id_lists, values],
        schema=MESSAGE_SCHEMA,
    )


def _read_messages(messages: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids, values = (
        pc.list_flatten(messages[column]).to_numpy() for column in ("ids", "values")
    )
    return ids, values.reshape(-1, width)
