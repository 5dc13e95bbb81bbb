"""Compare job outputs with row-by-row Python reference implementations on the edge-case dataset."""

import hashlib
import math
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from statistics import fmean

import pytest

from quitanda.operators.recommenders import POPULARITY_MODEL, SENTIMENT_MODEL
from quitanda.plans import (
    analytics,
    dashboard,
    evaluation,
    factors,
    intake,
    landing,
    line_jobs,
    quality,
    recommendations,
    sentiment,
    warehouse,
)
from quitanda.sources.schemas import ENTITIES, ColumnType
from tests.support import plain
from tests.support.market import (
    DEGREES,
    WHOLE,
    ReferenceMarket,
    group_by,
    mean,
    moment,
    number,
    round_half_up,
    round_stable,
    rounded_ratio,
    total,
)
from tests.support.tables import rows

MODEL_WEIGHTS = {POPULARITY_MODEL: None, SENTIMENT_MODEL: 0.6}


@pytest.fixture(scope="module")
def market(awkward):
    return ReferenceMarket(awkward)


@pytest.fixture
def expect(spark, awkward_dir):
    def assert_job_output(job, expected, *columns):
        expected = Counter(expected)
        result = job(spark, awkward_dir)
        hashable_rows = (
            tuple(tuple(x) if isinstance(x, list) else x for x in row)
            for row in rows(result, *columns)
        )
        assert expected and Counter(hashable_rows) == expected

    return assert_job_output


def parse_raw_lines(market, entity):
    contents = (
        file["content"]
        for file in market.tables["landing_files"]
        if file["entity"] == entity
    )
    lines = [
        line
        for text in contents
        for line in re.split("[\r\n]", text.removeprefix("\ufeff"))
        if line.strip(" ")
    ]
    return [
        [
            re.sub(r'^"(.*)"$', r"\1", field.strip(" ")).strip(" ")
            for field in line.split(",")
        ]
        for line in lines
    ]


def total_revenue(lines):
    return total(line.revenue for line in lines)


def rank_top_n(values, n):
    """Return (rank, key, value) for the top n values, breaking ties by ascending key and sorting nulls last."""
    sorted_keys = sorted(
        values, key=lambda key: (values[key] is None, -(values[key] or 0), key)
    )
    return [(rank, key, values[key]) for rank, key in enumerate(sorted_keys[:n], 1)]


def test_raw_order_item_and_order_lines(market, expect):
    def classify_item(fields):
        if len(fields) < 7 or fields[0] == "order_id":
            return "malformed" if len(fields) < 7 else "header"
        price, freight = map(number, fields[5:7])
        return (
            "malformed"
            if None in (price, freight)
            else "valid" if price > 0 else "non_positive_price"
        )

    def classify_order(fields):
        if len(fields) < 8 or fields[0] == "order_id":
            return "malformed" if len(fields) < 8 else "header"
        if fields[2] != "delivered":
            return "non_delivered"
        return (
            "valid"
            if moment(fields[3])
            else "missing_timestamp" if fields[3] in ("", "\\N") else "malformed"
        )

    items = group_by(parse_raw_lines(market, "order_items"), classify_item)
    orders = group_by(parse_raw_lines(market, "orders"), classify_order)
    by_entity = {"order_items": items, "orders": orders}
    expect(
        line_jobs.raw_line_counters,
        [
            (e, name, len(group))
            for e in by_entity
            for name, group in by_entity[e].items()
        ],
    )
    expect(
        line_jobs.orders_by_month,
        Counter(fields[3][:7] for fields in orders["valid"]).items(),
    )
    by_product = group_by(items["valid"], lambda fields: fields[2])
    revenues = {
        product: sum(number(x[5]) + number(x[6]) for x in group)
        for product, group in by_product.items()
    }
    expect(line_jobs.revenue_by_product, revenues.items())
    expect(
        line_jobs.top_raw_products,
        [row[1:] for row in rank_top_n(revenues, 15)],
        "product_id",
        "revenue",
    )


def test_raw_payment_lines(market, expect):
    records = (
        fields
        for fields in parse_raw_lines(market, "payments")
        if len(fields) > 4 and fields[0] != "order_id"
    )
    payments = [(fields[2] or "unknown", number(fields[4])) for fields in records]
    by_type = group_by(
        (row for row in payments if row[1] is not None and row[1] >= 0),
        lambda row: row[0],
    )
    amounts = {
        payment_type: [value for _, value in group]
        for payment_type, group in by_type.items()
    }
    expect(
        line_jobs.payment_totals,
        [
            (key, len(group), sum(group), mean(group, 2))
            for key, group in amounts.items()
        ],
    )


def test_monthly_gmv_from_landing_files(market, expect):
    def parse_records(entity):
        contents = (
            file["content"]
            for file in market.tables["landing_files"]
            if file["entity"] == entity
        )
        records = (
            record
            for content in contents
            for record in plain.parse_csv_records(content)
        )
        return [
            [re.sub("\r\n|\n", " ", field) for field in record] + [""] * 8
            for record in records
        ]

    orders = [
        x
        for x in parse_records("orders")
        if x[0] and x[2].strip(" ") == "delivered" and moment(x[3])
    ]
    items = [
        (x[0], number(x[5]), number(x[6]))
        for x in parse_records("order_items")
        if (number(x[5]) or 0) > 0
    ]
    lines = [
        (moment(order[3]).isoformat()[:7], *item)
        for order in orders
        for item in items
        if item[0] == order[0]
    ]
    expect(
        landing.landing_to_monthly_gmv,
        [
            (
                month,
                len({x[1] for x in group}),
                len(group),
                total(x[2] + x[3] for x in group if x[3] is not None),
            )
            for month, group in group_by(lines, lambda line: line[0]).items()
        ],
    )


def test_imported_rows(market, expect):
    key_field_counts = {"order_items": 2, "payments": 2, "reviews": 2, "geolocation": 0}
    required_field_counts = {
        "orders": 2,
        "order_items": 4,
        "payments": 2,
        "reviews": 2,
        "customers": 2,
    }
    latest_records = {}
    for file in sorted(
        market.tables["landing_files"],
        key=lambda file: (file["landed_at"], file["file_path"]),
    ):
        entity = next(
            (entity for entity in ENTITIES if entity.name == file["entity"]), None
        )
        expected_checksum = (file["listed_sha256"] or "").strip().lower()
        if entity and expected_checksum in (
            "",
            hashlib.sha256(file["content"].encode()).hexdigest(),
        ):
            for fields in plain.parse_csv_records(file["content"]):
                is_complete = len(fields) == len(entity.columns) and all(
                    fields[: required_field_counts.get(entity.name, 1)]
                )
                if is_complete and fields[0] != next(iter(entity.columns)):
                    key = tuple(fields[: key_field_counts.get(entity.name, 1)]) or len(
                        latest_records
                    )
                    latest_records[entity.table, key] = tuple(
                        field or None for field in fields
                    )
    expect(
        intake.import_csv,
        [(table, fields) for (table, _), fields in latest_records.items()],
    )


def test_top_categories_and_products(market, expect):
    matched_lines = (
        line
        for line in market.sold
        if line.order.month and line.product in market.categories
    )
    by_month = group_by(matched_lines, lambda line: line.order.month)
    revenues = {
        m: {
            c: total_revenue(group)
            for c, group in group_by(by_month[m], lambda x: x.category).items()
        }
        for m in by_month
    }
    expect(
        analytics.top_categories_per_month,
        [(m, *row) for m in revenues for row in rank_top_n(revenues[m], 5)],
    )
    sales = group_by(market.sold, lambda line: line.product)
    expect(
        dashboard.top_products,
        [
            (
                p,
                rank,
                sales[p][0].category,
                len(sales[p]),
                revenue,
                f"{p[:16]}... ({sales[p][0].category})",
            )
            for rank, p, revenue in rank_top_n(
                {product: total_revenue(group) for product, group in sales.items()}, 100
            )
        ],
    )


def test_revenue_map(spark, market, awkward_dir):
    def normalise_zip(text):
        return (
            text.strip(" ").zfill(5)
            if re.fullmatch("[0-9]{1,5}", (text or "").strip(" "))
            else None
        )

    geo_rows = (list(row.values()) for row in market.tables["geolocation"])
    locations = {
        (normalise_zip(code), number(lat, DEGREES), number(lng, DEGREES))
        for code, lat, lng, *_ in geo_rows
    }
    expected = []
    lines_with_zip = (line for line in market.sold if normalise_zip(line.order.zip))
    for code, group in sorted(
        group_by(lines_with_zip, lambda line: normalise_zip(line.order.zip)).items()
    ):
        points = [
            location
            for location in locations
            if location[0] == code and None not in location
        ]
        centroid = [
            pytest.approx(fmean(point[axis] for point in points)) if points else None
            for axis in (1, 2)
        ]
        expected.append(
            (
                code,
                len({line.order_id for line in group}),
                total_revenue(group),
                len(points),
                *centroid,
            )
        )
    assert rows(analytics.zip_revenue_map(spark, awkward_dir)) == expected


def test_payment_mix_and_review_scores(market, expect):
    expected = []
    for payment_type, group in group_by(
        market.tables["order_payments"], lambda row: row["payment_type"]
    ).items():
        amounts = [number(row["payment_value"]) for row in group]
        instalments = [number(row["payment_installments"], WHOLE) for row in group]
        expected.append(
            (
                payment_type,
                len(group),
                total(amounts),
                mean(amounts, 2),
                mean(instalments, 2),
                payment_type != "not_defined",
            )
        )
    expect(analytics.payment_mix, expected)
    star_counts = Counter(review.stars for review in market.reviews)
    expect(
        analytics.review_score_distribution,
        [
            (k, n, rounded_ratio(100 * n, star_counts.total(), 2))
            for k, n in star_counts.items()
        ],
    )


def test_payment_reconciliation(market, expect):
    lines = group_by(market.lines, lambda line: line.order_id)
    payments = group_by(market.tables["order_payments"], lambda row: row["order_id"])

    def reconcile_order(order_id):
        billed = [line.revenue for line in lines.get(order_id, [])]
        paid = [number(row["payment_value"]) for row in payments.get(order_id, [])]
        if None in billed + paid:
            outcome = "unreadable_amount"
        elif not (billed and paid):
            outcome = "without_payment" if billed else "without_lines"
        else:
            outcome = (
                "settled"
                if sum(paid) == sum(billed)
                else "overpaid" if sum(paid) > sum(billed) else "underpaid"
            )
        return outcome, total(billed), total(paid)

    outcomes = group_by(
        map(reconcile_order, lines.keys() | payments.keys()), lambda row: row[0]
    )
    expect(
        quality.payment_reconciliation,
        [
            (name, len(group), total(x[1] for x in group), total(x[2] for x in group))
            for name, group in outcomes.items()
        ],
    )


def test_purchase_hours_and_cohorts(market, expect):
    delivered = [
        order for order in market.orders.values() if order.is_delivered and order.month
    ]
    hourly_counts = Counter(
        order.bought.hour
        for order in delivered
        if "2017-01" <= order.month <= "2018-08"
    )
    expect(warehouse.purchase_hours, hourly_counts.items())
    by_customer = group_by(
        (order for order in delivered if order.person is not None),
        lambda order: order.person,
    )
    purchase_months = [
        {order.month for order in group} for group in by_customer.values()
    ]
    active_counts = Counter(
        (min(months), month) for months in purchase_months for month in months
    )
    expect(
        analytics.repeat_purchase_cohorts,
        [
            (
                c,
                m,
                n,
                active_counts[c, c],
                rounded_ratio(100 * n, active_counts[c, c], 2),
            )
            for (c, m), n in active_counts.items()
        ],
    )


def test_column_profile(market, expect):
    parsers = {ColumnType.TEXT: str, ColumnType.TIME: moment, ColumnType.AMOUNT: number}
    parsers |= {
        ColumnType.WHOLE: lambda text: number(text, WHOLE),
        ColumnType.DEGREES: lambda text: number(text, DEGREES),
    }
    expected = []
    for entity in ENTITIES:
        for column, column_type in entity.columns.items():
            values = [row[column] for row in market.tables[entity.table]]
            populated = [
                value for value in values if (value or "").strip(" ") not in ("", "\\N")
            ]
            null_count = values.count(None)
            invalid_count = sum(
                parsers[column_type](value) is None for value in populated
            )
            expected.append(
                (
                    entity.table,
                    column,
                    len(values),
                    null_count,
                    len(values) - len(populated) - null_count,
                    invalid_count,
                )
            )
    expect(quality.null_profile, expected)


def test_dashboard_kpis(market, expect):
    delivery_lines = (
        x
        for x in market.sold
        if x.order.bought and x.order.arrived and x.order.state is not None
    )
    state_stats = []
    for state, group in group_by(delivery_lines, lambda line: line.order.state).items():
        if (order_count := len({line.order_id for line in group})) > 500:
            avg_days = mean(
                (Decimal((x.order.arrived - x.order.bought).days) for x in group), 1
            )
            state_stats.append(
                (
                    state,
                    rounded_ratio(
                        100 * sum(x.order.is_late for x in group), order_count, 2
                    ),
                    avg_days,
                )
            )
    worst = min(state_stats, key=lambda row: (-row[1], row[0]))
    columns = (
        "states",
        "mean_delivery_days",
        "worst_state",
        "worst_late_pct",
        "worst_delivery_days",
    )
    expect(
        dashboard.delivery_insight,
        [
            (
                len(state_stats),
                mean((Decimal(str(x[2])) for x in state_stats), 1),
                *worst,
            )
        ],
        *columns,
    )

    dated_lines = [line for line in market.sold if line.order.month]
    ((_, *top_category),) = rank_top_n(
        {
            c: total_revenue(group)
            for c, group in group_by(market.sold, lambda x: x.category).items()
        },
        1,
    )
    buyers = Counter(
        x.person
        for x in market.orders.values()
        if x.is_delivered and x.person is not None
    )
    repeat_count = sum(count > 1 for count in buyers.values())
    payments = market.tables["order_payments"]
    undefined = [
        number(row["payment_value"])
        for row in payments
        if row["payment_type"] == "not_defined"
    ]
    sales_kpis = (
        len({line.order_id for line in dated_lines}),
        total_revenue(dated_lines),
    )
    repeat_kpis = (repeat_count, rounded_ratio(100 * repeat_count, len(buyers), 2))
    expect(
        dashboard.overview_kpis,
        [
            (
                *sales_kpis,
                *top_category,
                len(buyers),
                *repeat_kpis,
                len(undefined),
                total(undefined),
            )
        ],
    )


def test_sentiment_reports(market, expect):
    delivered_reviews = (
        x
        for x in market.reviews
        if x.order and x.order.is_delivered and x.order.bought and x.order.arrived
    )
    groups = group_by(
        (x for x in delivered_reviews if x.words),
        lambda x: (x.order.month, "late" if x.order.is_late else "on_time"),
    )
    scores = {key: [review.score for review in group] for key, group in groups.items()}
    expect(
        sentiment.sentiment_by_month_and_lateness,
        [
            (
                *key,
                len(group),
                sum(score < 0 for score in group),
                round_stable(fmean(group)),
            )
            for key, group in scores.items()
        ],
    )
    product_scores = [
        score for score, _ in market.product_sentiment(market.reviews).values()
    ]
    review_count = len(market.reviews)
    text_count = sum(review.has_text for review in market.reviews)
    stats = (
        len(product_scores),
        mean((Decimal(str(score)) for score in product_scores), 4),
        min(product_scores),
        max(product_scores),
    )
    expect(
        sentiment.sentiment_coverage,
        [
            (
                review_count,
                text_count,
                rounded_ratio(100 * text_count, review_count, 1),
                *stats,
            )
        ],
    )


def test_lexicon_candidates(market, expect):
    negators = set(market.lexicon["negator"])
    known_terms = negators.union(market.lexicon["positive"], market.lexicon["negative"])
    occurrences = {
        (review_index, word, review.stars > 3)
        for review_index, review in enumerate(market.reviews)
        for pos, word in enumerate(review.words)
        if review.stars in (1, 2, 4, 5)
        and word not in known_terms
        and negators.isdisjoint(review.words[max(pos - 2, 0) : pos])
    }
    candidates = {"positive": {}, "negative": {}}
    for word, group in group_by(occurrences, lambda occurrence: occurrence[1]).items():
        positive_count = sum(occurrence[2] for occurrence in group)
        total_count = len(group)
        if total_count >= 10:
            polarity = "positive" if 2 * positive_count > total_count else "negative"
            candidates[polarity][word] = rounded_ratio(
                max(positive_count, total_count - positive_count) + 1,
                total_count + 2,
                4,
            )
    expected = [
        (polarity, *row)
        for polarity, words in candidates.items()
        for row in rank_top_n(words, 25)
    ]
    expect(sentiment.lexicon_candidates, expected, "kind", "rank", "word", "agreement")


def test_customer_profiles_and_ratings(market, expect):
    by_customer = group_by(
        (line for line in market.sold if line.person is not None),
        lambda line: line.person,
    )
    n_products = {
        customer: len(products)
        for customer, products in market.histories(market.sold).items()
    }
    expect(
        recommendations.customer_profiles,
        [
            (
                c,
                n_products[c],
                tuple(sorted({x.category for x in group})),
                total_revenue(group) or 0,
                n_products[c] > 1,
                n_products[c] > 2,
            )
            for c, group in by_customer.items()
        ],
    )
    priced_lines = (
        line
        for group in by_customer.values()
        for line in group
        if line.price is not None
    )
    prices = {
        pair: [x.price for x in group]
        for pair, group in group_by(
            priced_lines, lambda x: (x.person, x.product)
        ).items()
    }
    rating_counts = Counter(customer for customer, _ in prices)
    training_pairs = {
        pair: group for pair, group in prices.items() if rating_counts[pair[0]] >= 3
    }
    expect(
        factors.als_ratings,
        [
            (
                *pair,
                len(group),
                sum(group),
                float(
                    Decimal(str(round_half_up(math.log1p(len(group)), 4)))
                    + min(sum(group) / 100, 5)
                ),
            )
            for pair, group in training_pairs.items()
        ],
    )
    scopes = {"all": prices, "model": training_pairs}
    shapes = [
        (scope, len(pairs), *(len(set(ids)) for ids in zip(*pairs)))
        for scope, pairs in scopes.items()
    ]
    expect(
        factors.interaction_matrix_stats,
        [(*shape, rounded_ratio(shape[1], shape[2], 2)) for shape in shapes],
    )


def test_recommendation_queries(market, expect):
    recommend = market.recommender(market.sold, market.reviews, 0.6)
    by_customer = {
        customer: recommend(history)
        for customer, history in market.histories(market.sold).items()
    }
    product_counts = Counter(
        product for recs in by_customer.values() for product in recs
    )
    expect(
        recommendations.most_recommended_products,
        rank_top_n(product_counts, 10),
        "rank",
        "product_id",
        "customers",
    )
    stats = (
        len(by_customer),
        product_counts.total(),
        rounded_ratio(product_counts.total(), len(by_customer), 2),
    )
    expect(
        recommendations.recommendation_list_stats,
        [(model, *stats) for model in MODEL_WEIGHTS],
    )
    target = min((customer, recs[0]) for customer, recs in by_customer.items() if recs)[
        1
    ]
    audience = [
        (customer, target, recs.index(target) + 1, product_counts[target])
        for customer, recs in by_customer.items()
        if target in recs
    ]
    expect(
        recommendations.product_audience,
        audience,
        "customer_unique_id",
        "product_id",
        "rank",
        "audience_size",
    )


def test_leave_one_out_evaluation(market, expect):
    ranks = [
        (customer, model, rank)
        for model, w in MODEL_WEIGHTS.items()
        for customer, rank in market.held_out_ranks(w).items()
    ]
    expect(evaluation.holdout_hits, ranks, "customer_unique_id", "model", "hit_rank")
    hits = {
        percent: list(map(bool, market.held_out_ranks(percent / 100).values()))
        for percent in range(0, 101, 20)
    }
    expect(
        evaluation.blend_weight_sweep,
        [
            (p, len(x), sum(x), rounded_ratio(sum(x), len(x), 4))
            for p, x in hits.items()
        ],
    )


def test_time_split_evaluation(market, expect):
    cutoff = datetime(2018, 7, 1)
    splits = group_by(
        (line for line in market.sold if line.order.bought),
        lambda line: line.order.bought < cutoff,
    )
    train_reviews = [
        review
        for review in market.reviews
        if review.answered and review.answered < cutoff
    ]
    train_histories = market.histories(splits[True])
    expected = []
    cases = [
        (train_histories.get(customer, set()), holdout)
        for customer, holdout in market.histories(splits[False]).items()
    ]
    segments = group_by(
        (
            (history, holdout - history)
            for history, holdout in cases
            if holdout - history
        ),
        lambda x: bool(x[0]),
    )
    for model, weight in MODEL_WEIGHTS.items():
        recommend = market.recommender(splits[True], train_reviews, weight)
        for is_known, group in segments.items():
            hits = sum(
                not targets.isdisjoint(recommend(history)) for history, targets in group
            )
            expected.append(
                (
                    model,
                    "known" if is_known else "new",
                    len(group),
                    hits,
                    rounded_ratio(hits, len(group), 4),
                )
            )
    expect(evaluation.time_split_evaluation, expected)
