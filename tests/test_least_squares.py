import tracemalloc

import numpy as np
import pyarrow as pa

from quitanda.functions import least_squares


def make_ratings_block(ids, other_ids):
    """Build a single block of ratings, all 3.0, in which no ID is split across blocks."""
    num_ratings = len(ids)
    constant_columns = {"block": 0, "other_pieces": 1, "rating": 3.0, "is_home": True}
    columns = {
        "id": ids,
        "other": other_ids,
        "ratings": np.bincount(ids)[ids],
        "draw": ids + 1,
    }
    return pa.table(
        columns
        | {
            name: np.full(num_ratings, value)
            for name, value in constant_columns.items()
        }
    )


def test_factors_are_sent_once_per_block_not_per_rating():
    customers, products = np.divmod(np.arange(100 * 60), 60)
    messages = least_squares.init_factor_messages(
        make_ratings_block(customers, products), size=10, blocks=3
    )
    assert messages["block"].to_pylist() == [0, 1, 2]
    assert messages["ids"].to_pylist() == [list(range(100))] * 3
    assert messages.nbytes < 3 * 100 * 90


def test_packed_messages_round_trip_and_compress_better():
    messages = least_squares.init_factor_messages(
        make_ratings_block(np.arange(30_000), np.arange(30_000) % 7), size=10, blocks=3
    )
    packed = least_squares.pack_messages(messages)
    assert least_squares.unpack_messages(packed).equals(messages)
    assert least_squares.unpack_messages(
        least_squares.pack_messages(messages.slice(1))
    ).equals(messages.slice(1))
    assert least_squares.unpack_messages(packed.slice(0, 0)).equals(
        messages.slice(0, 0)
    )
    raw_bytes = messages["values"][0].values.to_numpy().tobytes()
    assert len(pa.compress(packed["values"][0].as_py(), "lz4")) < 0.92 * len(
        pa.compress(raw_bytes, "lz4")
    )


def test_solve_block_does_not_hold_all_equations_in_memory():
    customers = np.arange(200_000) // 10
    products = np.arange(200_000) % 1_000
    messages = least_squares.init_factor_messages(
        make_ratings_block(products, customers), 10, 1
    )
    ratings = make_ratings_block(customers, products)
    tracemalloc.start()
    try:
        solution = least_squares.solve_block(messages, ratings, 10, 0.1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert solution["ids"].to_pylist() == [list(range(20_000))]
    assert peak_bytes < 200_000 * 11 * 8
