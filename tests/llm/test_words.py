import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quitanda.llm.arrays import RollingHash, groups, mix64
from quitanda.llm.parcels import Inbox, route_by_receiver, kept
from quitanda.llm.words import SPLIT_ON_WHITESPACE, hash_words, split_text_batches


@settings(database=None, deadline=None)
@given(
    st.lists(st.none() | st.text("ab \n\0é🙂\xa0", max_size=60), min_size=1, max_size=8)
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words(
        pa.array(["skipped", *texts], pa.string())[1:], SPLIT_ON_WHITESPACE
    )
    tokenised_texts = [re.findall(r"[^ \n]+", text or "") for text in texts]
    assert np.diff(hashed.bounds).tolist() == [
        len(tokens) for tokens in tokenised_texts
    ]
    words = [word for tokens in tokenised_texts for word in tokens]
    hashes = hashed.hashes.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_long_word_hash_depends_on_chunk_order():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    assert (
        len(
            set(
                hash_words(
                    pa.array([f"{a}{b}{c} {a}{c}{b} {b}{a}{c}"]), SPLIT_ON_WHITESPACE
                ).hashes
            )
        )
        == 3
    )


def test_rolling_hash_is_independent_of_window_position():
    window_hashes = RollingHash(
        mix64(np.array([1, 2, 3, 9, 1, 2, 3, 2, 1], np.uint64))
    ).windows(3)
    assert window_hashes[0] == window_hashes[4] and len(set(window_hashes)) == 6


def test_splits_batches_on_row_boundaries_without_data_loss():
    texts = ["a" * 7, None, "b" * 30, "", "c" * 4]
    batches = [
        batch["text"].to_pylist()
        for batch in split_text_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert batches == [texts[:3], texts[3:]]


def test_groups_span_batch_boundaries():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3])]
    assert [group["key"].to_pylist() for group in groups(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
    ]


def test_routing_round_trips_large_small_and_empty_batches():
    records = np.array(
        [(2**64 - 1 - n, -n) for n in range(900)], [("key", "u8"), ("count", "i4")]
    )
    records_by_sender = {
        1: records[:3],
        2: records[3:890],
        3: records[:0],
        4: records[890:],
    }
    batches = [
        route_by_receiver("test", sender, np.arange(len(payload)) // 400, payload)
        for sender, payload in records_by_sender.items()
    ]
    assert [batch["is_packed"].to_pylist() for batch in batches] == [
        [False],
        [True] * 3,
        [],
        [False],
    ]
    received, senders = Inbox([kept("other", 0, records[:0]), *batches]).with_senders(
        "test", records.dtype
    )
    assert (
        received.tolist() == records.tolist()
        and senders.tolist() == [1] * 3 + [2] * 887 + [4] * 10
    )
