"""Gibbs sampling of Chinese restaurant process seating arrangements, vectorised across dishes.

The customers of a dish arrive in a fixed order, and the first always opens a table. With ``t`` tables open, customer
``i`` either opens a new table with the dish's weight (an opener) or joins an existing one with weight
``i - discount * t`` (a joiner). A seating is stored as the global indices of its openers, excluding each dish's first
customer, because prediction needs only the table counts.

The joining weight decomposes into ``(1 - discount) * i`` plus ``discount`` per earlier joiner. A joiner is therefore
either unlinked or linked to one specific earlier joiner, its parent. A sweep samples two blocks of variables, each
conditioned on the other: first the links, then whether each customer with no parent or children opens a table. Draws
within a block are independent, so a sweep is an exact blocked Gibbs step implemented with array operations.
"""

import numpy as np

from quitanda.llm.arrays import sizes_to_offsets, sorted_unique, expand_group_indices


def init_seating(
    customer_counts: np.ndarray, weights: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a zero-discount seating, where customer ``i`` opens a table with probability ``weight / (weight + i)``.

    Early customers are sampled individually and the rest by thinning a Poisson process, so the cost scales with the
    number of openers, even for a dish with billions of customers.
    """
    offsets = sizes_to_offsets(customer_counts)
    early_counts = np.minimum(customer_counts - 1, (2 * weights).astype(np.int64))
    dish_idx, positions = expand_group_indices(early_counts)
    accepted = np.flatnonzero(
        rng.random(len(dish_idx)) * (weights[dish_idx] + positions + 1)
        < weights[dish_idx]
    )
    early_openers = offsets[dish_idx[accepted]] + positions[accepted] + 1

    rates = 1.5 * weights
    log_spans = np.log(customer_counts / (early_counts + 1))
    dish_idx = np.repeat(
        np.arange(len(customer_counts)), rng.poisson(rates * log_spans)
    )
    positions = (
        (early_counts[dish_idx] + 1)
        * np.exp(log_spans[dish_idx] * rng.random(len(dish_idx)))
    ).astype(np.int64)
    accepted = rng.random(len(dish_idx)) * rates[dish_idx] * np.log1p(
        1 / positions
    ) < np.log1p(weights[dish_idx] / positions)
    late_openers = (offsets[dish_idx] + positions)[
        accepted & (positions < customer_counts[dish_idx])
    ]
    return sorted_unique(np.concatenate([early_openers, late_openers]))


def resample_seating(
    openers: np.ndarray,
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run one Gibbs sweep over all customers.

    Links only affect the candidates (current joiners proposed as openers), so only links to those are sampled.
    """
    proposed = init_seating(customer_counts, weights / (1 - discount), rng)
    openers_before, is_opener = _search_sorted(proposed, openers)
    candidate_idx = np.flatnonzero(~is_opener)
    # From here on, customer indices skip the openers: each dish has its first customer followed by its joiners.
    opener_offsets = np.searchsorted(openers, sizes_to_offsets(customer_counts))
    offsets = sizes_to_offsets(customer_counts) - opener_offsets
    candidates = proposed[candidate_idx] - openers_before[candidate_idx]

    def choose_parents(
        joiners: np.ndarray,
        dish_idx: np.ndarray,
        prior_opener_counts: np.ndarray,
        draws: np.ndarray,
    ) -> np.ndarray:
        """Return each joiner's parent as an index among the earlier joiners. An out-of-range index means unlinked."""
        prior_joiner_counts = joiners - offsets[dish_idx] - 1
        table_counts = prior_opener_counts - opener_offsets[dish_idx] + 1
        return (
            draws * (prior_joiner_counts + (1 - discount) * table_counts) / discount
        ).astype(np.int64)

    # Sample the candidates' links first. Earlier joiners can be indexed in any order, so unlinked candidates go first.
    candidate_offsets = np.searchsorted(candidates, offsets)
    dish_idx = np.repeat(np.arange(len(customer_counts)), np.diff(candidate_offsets))
    local_parent_idx = choose_parents(
        candidates, dish_idx, openers_before[candidate_idx], rng.random(len(candidates))
    )
    is_unlinked = local_parent_idx >= candidates - offsets[dish_idx] - 1
    unlinked_before = sizes_to_offsets(is_unlinked)
    parent_idx = unlinked_before[candidate_offsets[dish_idx]] + local_parent_idx
    unlinked_idx = np.delete(
        np.flatnonzero(is_unlinked), parent_idx[parent_idx < unlinked_before[:-1]]
    )

    # Any other joiner i links to an unlinked candidate with probability at most link_weights / (link_weights + i).
    unlinked_counts = np.bincount(
        dish_idx[unlinked_idx], minlength=len(customer_counts)
    )
    link_weights = discount / (1 - discount) * unlinked_counts
    other_joiners = init_seating(np.diff(offsets), link_weights, rng)
    other_joiners = other_joiners[~_search_sorted(other_joiners, candidates)[1]]
    dish_idx = np.searchsorted(offsets, other_joiners, "right") - 1
    draws = (
        rng.random(len(other_joiners))
        * link_weights[dish_idx]
        / (link_weights[dish_idx] + other_joiners - offsets[dish_idx])
    )
    prior_opener_counts = np.searchsorted(
        openers - np.arange(len(openers)), other_joiners, "right"
    )
    parent_idx = sizes_to_offsets(unlinked_counts)[dish_idx] + choose_parents(
        other_joiners, dish_idx, prior_opener_counts, draws
    )
    is_opener[
        candidate_idx[
            np.delete(
                unlinked_idx,
                parent_idx[
                    parent_idx
                    < np.searchsorted(candidates[unlinked_idx], other_joiners)
                ],
            )
        ]
    ] = True
    return proposed[is_opener]


def resize_seating(
    openers: np.ndarray, old_counts: np.ndarray, new_counts: np.ndarray
) -> np.ndarray:
    """Adjust a seating to new customer counts, dropping the latest customers or adding new ones as joiners."""
    dish_idx = np.repeat(
        np.arange(len(old_counts)), count_tables(openers, old_counts) - 1
    )
    positions = openers - sizes_to_offsets(old_counts)[dish_idx]
    return (sizes_to_offsets(new_counts)[dish_idx] + positions)[
        positions < new_counts[dish_idx]
    ]


def count_tables(openers: np.ndarray, customer_counts: np.ndarray) -> np.ndarray:
    """Return the number of tables for each dish."""
    return 1 + np.diff(np.searchsorted(openers, sizes_to_offsets(customer_counts)))


def _search_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's left insertion index in ``sorted_values`` and whether it is present."""
    indices = np.searchsorted(sorted_values, values)
    return indices, np.append(sorted_values, -1)[indices] == values
