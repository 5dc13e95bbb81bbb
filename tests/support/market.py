"""In-memory reference model of the marketplace that applies the jobs' business rules row by row, without SQL."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean
from types import SimpleNamespace

from tests.support import plain

AMOUNT = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"
WHOLE = r"-?[0-9]{1,9}"
DEGREES = r"-?[0-9]{1,10}(\.[0-9]+)?"


def number(text: str | None, form: str = AMOUNT) -> Decimal | None:
    return Decimal(text) if re.fullmatch(form, (text or "").strip(" ")) else None


def moment(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)", (text or "").strip(" "), re.ASCII
    )
    try:
        return datetime(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def round_half_up(value: Decimal | float, scale: int) -> float:
    return float(Decimal(str(value)).quantize(Decimal(10) ** -scale, ROUND_HALF_UP))


def round_stable(value: float) -> float:
    return round_half_up(round_half_up(value, 10), 4)


def rounded_ratio(numerator, denominator, scale: int) -> float:
    return round_half_up(Decimal(numerator) / denominator, scale)


def total(values: Iterable[Decimal | None]) -> Decimal | None:
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def mean(values: Iterable[Decimal | None], scale: int) -> float | None:
    non_null = [value for value in values if value is not None]
    return rounded_ratio(sum(non_null), len(non_null), scale) if non_null else None


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


class ReferenceMarket:
    """Source rows parsed into ``orders``, ``lines`` and ``reviews``; ``sold`` holds the lines of delivered orders."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = tables
        translations = dict(row.values() for row in tables["category_translation"])
        self.categories = {}
        for product in tables["shop_products"]:
            name = (product["product_category_name"] or "").strip(" ")
            translated = translations.get(name) if name else "unknown"
            self.categories[product["product_id"]] = (
                name if translated is None else translated
            )
        terms_by_kind = group_by(tables["sentiment_lexicon"], lambda row: row["kind"])
        self.lexicon = {
            kind: [row["term"] for row in terms]
            for kind, terms in terms_by_kind.items()
        }
        customers = {row["customer_id"]: row for row in tables["shop_customers"]}
        self.orders = {
            row["order_id"]: self._order(row, customers)
            for row in tables["shop_orders"]
        }
        self.lines = [self._line(row) for row in tables["order_items"]]
        self.sold = [
            line for line in self.lines if line.order and line.order.is_delivered
        ]
        self.reviews = [self._review(row) for row in tables["order_reviews"]]

    @staticmethod
    def _order(row: dict, customers: dict) -> SimpleNamespace:
        customer = customers.get(row["customer_id"], {})
        timestamp_cols = (
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
        purchased_at, delivered_at, estimated_delivery = (
            moment(row[column]) for column in timestamp_cols
        )
        return SimpleNamespace(
            is_delivered=row["order_status"] == "delivered",
            bought=purchased_at,
            arrived=delivered_at,
            month=purchased_at and purchased_at.isoformat()[:7],
            is_late=bool(
                delivered_at
                and estimated_delivery
                and delivered_at > estimated_delivery
            ),
            person=customer.get("customer_unique_id"),
            state=customer.get("customer_state"),
            zip=customer.get("customer_zip_code_prefix"),
        )

    def _line(self, row: dict) -> SimpleNamespace:
        order = self.orders.get(row["order_id"])
        price = number(row["price"])
        freight = number(row["freight_value"])
        return SimpleNamespace(
            order_id=row["order_id"],
            order=order,
            person=order and order.person,
            product=row["product_id"],
            category=self.categories.get(row["product_id"], "unknown"),
            price=price,
            revenue=None if price is None or freight is None else price + freight,
        )

    def _review(self, row: dict) -> SimpleNamespace:
        text = row["review_comment_message"]
        positive_hits, negative_hits = plain.count_lexicon_hits(text, self.lexicon)
        return SimpleNamespace(
            order_id=row["order_id"],
            order=self.orders.get(row["order_id"]),
            stars=number(row["review_score"], WHOLE),
            answered=moment(row["review_answer_timestamp"]),
            words=plain.words(text),
            # Python treats four control characters as whitespace that Unicode does not.
            has_text=bool(re.search(r"[\S\x1c-\x1f]", text or "")),
            score=(
                (positive_hits - negative_hits) / max(positive_hits + negative_hits, 1)
                if plain.words(text)
                else None
            ),
        )

    def product_sentiment(self, reviews: list) -> dict[str, tuple[float, int]]:
        """Return each product's weighted sentiment score and number of reviewed orders."""
        reviews_by_order = group_by(
            (review for review in reviews if review.has_text),
            lambda review: review.order_id,
        )
        scores_by_product = defaultdict(list)
        reviewed_lines = (
            line for line in self.lines if line.order_id in reviews_by_order
        )
        for order_id, lines in group_by(
            reviewed_lines, lambda line: line.order_id
        ).items():
            order_score = fmean(
                review.score or 0 for review in reviews_by_order[order_id]
            )
            revenues = [max(line.revenue or 0, 0) for line in lines]
            for line, revenue in zip(lines, revenues):
                weight = (
                    float(revenue / sum(revenues)) if any(revenues) else 1 / len(lines)
                )
                scores_by_product[line.product].append((order_id, order_score, weight))
        columns = {
            product: list(zip(*rows)) for product, rows in scores_by_product.items()
        }
        return {
            product: (
                round_stable(fmean(scores, weights)) if any(weights) else 0.0,
                len(set(order_ids)),
            )
            for product, (order_ids, scores, weights) in columns.items()
        }

    def recommender(
        self, lines: list, reviews: list, weight: float | None
    ) -> Callable[[set[str]], list[str]]:
        """Build a recommender that ranks by revenue, or by blended score if a popularity ``weight`` is given."""
        sales = group_by(lines, lambda line: line.product)
        revenue = {
            product: float(total(line.revenue for line in group) or 0)
            for product, group in sales.items()
        }
        if weight is None:
            candidates = [
                (p, group[0].category, revenue[p], len({x.order_id for x in group}))
                for p, group in sales.items()
            ]
            return lambda purchased: plain.reference_recommendations(
                purchased, candidates, 10, False, 10
            )

        def min_max_scale(values: dict[str, float]) -> dict[str, float]:
            low, high = (
                Decimal(str(agg_func(values.values()))) for agg_func in (min, max)
            )
            return {
                key: rounded_ratio(
                    Decimal(str(x)) - low, high - low + Decimal("1e-9"), 4
                )
                for key, x in values.items()
            }

        sentiment = self.product_sentiment(reviews)
        popularity = min_max_scale(revenue)
        scaled_sentiment = min_max_scale(
            {p: score for p, (score, _) in sentiment.items()}
        )
        max_count = max(n for _, n in sentiment.values())
        smoothed_sentiment = {
            p: n / max_count * scaled_sentiment[p] + (1 - n / max_count) * 0.5
            for p, (_, n) in sentiment.items()
        }
        blended_scores = {
            p: round_stable(
                weight * popularity[p] + (1 - weight) * smoothed_sentiment.get(p, 0.5)
            )
            for p in sales
        }
        candidates = [
            (p, group[0].category, blended_scores[p], 0) for p, group in sales.items()
        ]
        return lambda purchased: plain.reference_recommendations(
            purchased, candidates, 30, True, 10
        )

    @staticmethod
    def histories(lines: Iterable) -> dict[str, set[str]]:
        """Return the products purchased by each customer with a non-null ID."""
        lines_by_customer = group_by(
            (line for line in lines if line.person is not None),
            lambda line: line.person,
        )
        return {
            customer: {line.product for line in group}
            for customer, group in lines_by_customer.items()
        }

    def held_out_ranks(self, weight: float | None) -> dict[str, int | None]:
        """Return the leave-one-out rank of each eligible customer's held-out product, or None if not recommended."""
        purchases = {
            customer: products
            for customer, products in self.histories(self.sold).items()
            if len(products) > 1
        }
        min_hashes = {
            c: min(
                (hashlib.md5(f"42|{c}|{p}".encode()).hexdigest(), p) for p in products
            )
            for c, products in purchases.items()
        }
        held_out = {customer: product for customer, (_, product) in min_hashes.items()}
        splits = group_by(
            self.sold, lambda line: held_out.get(line.person) == line.product
        )
        held_out_orders = {line.order_id for line in splits[True]}
        recommend = self.recommender(
            splits[False],
            [r for r in self.reviews if r.order_id not in held_out_orders],
            weight,
        )
        recommendations = {
            customer: recommend(purchases[customer] - {product})
            for customer, product in held_out.items()
        }
        return {
            c: ranked.index(held_out[c]) + 1 if held_out[c] in ranked else None
            for c, ranked in recommendations.items()
        }
