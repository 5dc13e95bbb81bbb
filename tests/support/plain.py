"""Row-by-row reference implementations that favour clarity over speed."""

import csv
import io
import re
import unicodedata


def parse_csv_records(content: str) -> list[list[str]]:
    """Parse records with the standard library CSV reader, skipping the header and empty lines."""
    reader = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    return [record for record in reader if record][1:]


def words(text: str | None) -> list[str]:
    decomposed = unicodedata.normalize("NFKD", (text or "").lower())
    return re.findall("[a-z0-9]+", "".join(filter(str.isascii, decomposed)))


def count_lexicon_hits(
    text: str | None, lexicon: dict[str, list[str]]
) -> tuple[int, int]:
    """Return the positive and negative lexicon hit counts, accounting for negation."""
    tokens = words(text)
    term_polarity = dict.fromkeys(lexicon["negative"], -1) | dict.fromkeys(
        lexicon["positive"], 1
    )
    negated_positions = {
        i + offset
        for i, token in enumerate(tokens)
        if token in lexicon["negator"]
        for offset in (1, 2)
    }
    polarities = [
        term_polarity.get(token, 0) * (-1 if i in negated_positions else 1)
        for i, token in enumerate(tokens)
    ]
    phrase_hits = sum(
        phrase in " ".join(tokens) for phrase in lexicon["negative_phrase"]
    )
    return polarities.count(1), polarities.count(-1) + 2 * phrase_hits


def reference_recommendations(
    purchased: set[str], products: list[tuple], pool_size: int, rerank: bool, top_k: int
) -> list[str]:
    """Return a customer's recommendations by sorting all (id, category, score, tiebreaker) product tuples."""
    purchased_categories = {
        category for product_id, category, *_ in products if product_id in purchased
    }

    def candidate_sort_key(row):
        product_id, category, score, tiebreaker = row
        return (
            (0, category) if category in purchased_categories else (1, ""),
            -score,
            -tiebreaker,
            product_id,
        )

    candidates = sorted(
        (row for row in products if row[0] not in purchased), key=candidate_sort_key
    )[:pool_size]
    return [
        row[0]
        for row in sorted(candidates, key=lambda row: -row[2] if rerank else 0)[:top_k]
    ]
