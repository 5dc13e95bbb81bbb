"""Synthetic marketplace test data with as many edge cases and invalid values as possible."""

import csv
import hashlib
import io
import random
from datetime import UTC, datetime, timedelta

from quitanda.sources.schemas import ENTITIES, LANDING_TABLE, LEXICON_TABLE

UNPARSEABLE_VALUES = [None, "", "  ", "\\N", "n/d", "null", "١٢", "3\t"]
EDGE_CASE_TIMESTAMPS = [
    *UNPARSEABLE_VALUES,
    " 2018-07-01 00:00:00 ",
    "2018-06-30 23:59:59",
    "2018-02-30 10:00:00",
    "2018-13-01 10:00:00",
    "2018-01-01 24:00:00",
    "2018-01-01 23:59:60",
    "2018-01-01T10:00:00",
    "2018-01-01 10:00:00\n",
    "2018-01-01 10:00:00.5",
    "2018-01-01 10:00:0Z",
    "2018-1-1 10:00:00",
    "2018-01-01",
    "17/03/2018 09:41",
    "2017-10-15 00:30:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:30",
    "0999-05-05 05:05:05",
    "2999-12-31 23:59:59",
]
EDGE_CASE_AMOUNTS = [
    *UNPARSEABLE_VALUES,
    "0",
    "0.00",
    "-0.00",
    "-35.5",
    " 7.10 ",
    "12,90",
    "1e3",
    ".5",
    "5.",
    "+5",
    "1.005",
]
EDGE_CASE_INTEGERS = [
    *UNPARSEABLE_VALUES,
    "0",
    "-1",
    "10",
    "007",
    " 2 ",
    "4.0",
    "+3",
    "1234567890",
    "999999999",
]
EDGE_CASE_STATUSES = [
    None,
    "",
    " delivered ",
    "Delivered",
    "delivered\t",
    "shipped",
    "canceled",
]
EDGE_CASE_STATES = [None, "", "sp", " SP", "XX", "DF", "unknown"]
EDGE_CASE_PAYMENT_TYPES = [
    None,
    "",
    " boleto",
    "Voucher",
    "not_defined",
    "unknown",
    'a"b',
    "tab\tbed",
]
EDGE_CASE_NAMES = [
    "",
    " padded ",
    "it's",
    'say "so"',
    "a,b",
    "two\r\nlines",
    "back\\slash",
    "ü\uffee",
    "ü\U0001f600",
    "#7",
]
CATEGORIES = [
    "casa",
    " casa ",
    "CASA",
    "lar",
    "esporte",
    "livros",
    "sem_traducao",
    "unknown",
    None,
    " ",
    *EDGE_CASE_NAMES,
]
TRANSLATIONS = {
    "casa": "home",
    "lar": "home",
    "esporte": "sport",
    "livros": None,
    "": "blank",
    "it's": "",
    "x": "y",
}
LEXICON = {
    "positive": [
        "bom",
        "otimo",
        "gostei",
        "recomendo",
        "eficiente",
        "caro",
        "Legal",
        "muito bom",
        "d'agua",
    ],
    "negative": ["ruim", "defeito", "nao", "nunca", "caro", "péssimo"],
    "negator": ["nao", "sem", "nunca"],
    "negative_phrase": ["nao gostei", "nao chegou", "o ruim"],
    "other": ["produto"],
}
WORDS = [
    *"bom BOM Ótimo o\u0301timo gostei recomendo eﬁciente ｂｏｍ caro legal ruim defeito Não nao nunca sem".split(),
    *"péssimo chegou produto entrega muito ½ ™ İ ß 😀 — , ! \\ \" ' 10 \u200b ㎒ \U0001d401om".split(),
    "\r\n",
    "\u00a0",
    "\x00",
]
EDGE_CASE_MESSAGES = [
    None,
    None,
    None,
    "",
    " ",
    "\u00a0\u2003\n",
    "\x1c",
    "\u200b",
    "!!!",
    "😀",
    "bom " * 3000 + "nao gostei",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def time(self, timestamp: datetime) -> str | None:
        return self.mostly(f"{timestamp:%Y-%m-%d %H:%M:%S}", EDGE_CASE_TIMESTAMPS, 0.06)

    def amount(self) -> str | None:
        return self.mostly(
            self.choice(
                ["10.00", "19.9", "0.05", "250", f"{self.uniform(1, 400):.2f}"]
            ),
            EDGE_CASE_AMOUNTS,
        )

    def message(self) -> str | None:
        words = self.choices(WORDS, k=self.randint(1, 12))
        return self.mostly(
            "".join(word + self.mostly(" ", [""]) for word in words),
            EDGE_CASE_MESSAGES,
            0.3,
        )

    def resent(self, rows: list) -> list:
        return self.sample(
            with_duplicates := rows + self.choices(rows, k=len(rows) // 10),
            len(with_duplicates),
        )


def _generate_entities(
    rng: _RandomDataGenerator, order_ids: list[str]
) -> dict[str, list[tuple]]:
    product_ids = [f"p{index:03}" for index in range(150)] + EDGE_CASE_NAMES
    orders = []
    customers = []
    items = []
    payments = []
    reviews = []
    for order_id in order_ids:
        purchased_at = datetime(2018, 3, 1) + timedelta(
            seconds=rng.randrange(180 * 86400)
        )
        delivered_at = purchased_at + timedelta(hours=rng.randrange(-30, 500))
        estimated_delivery = rng.choice(
            [delivered_at, purchased_at + timedelta(days=12)]
        )
        timestamps = map(
            rng.time,
            (
                purchased_at,
                purchased_at,
                delivered_at,
                delivered_at,
                estimated_delivery,
            ),
        )
        customer_id = rng.mostly(f"c-{order_id}", ["nobody", f"c-{order_ids[0]}"], 0.04)
        if rng.random() < 0.97:
            orders.append(
                (
                    order_id,
                    customer_id,
                    rng.mostly("delivered", EDGE_CASE_STATUSES),
                    *timestamps,
                )
            )
        customer_unique_id = rng.mostly(
            f"u{rng.randrange(len(order_ids) // 3)}",
            ["wholesale"] * 30 + EDGE_CASE_NAMES,
            0.2,
        )
        zip_code = rng.mostly(
            rng.choice(["01310", "1310", " 20040 ", "99999"]),
            [*UNPARSEABLE_VALUES, "123456", "١٢٣"],
        )
        customers.append(
            (
                f"c-{order_id}",
                customer_unique_id,
                zip_code,
                "cidade",
                rng.mostly(rng.choice(["SP", "RJ"]), EDGE_CASE_STATES),
            )
        )
        for item_number in range(1, rng.choice([1, 2, 2, 2, 2, 3, 3, 4, 7])):
            product_id = rng.mostly(
                rng.choice(product_ids), ["p000"] * 9 + ["unlisted"], 0.35
            )
            seller_id = rng.choice(["s1", "s2", "s3"])
            items.append(
                (
                    order_id,
                    str(item_number),
                    product_id,
                    seller_id,
                    rng.time(purchased_at),
                    rng.amount(),
                    rng.amount(),
                )
            )
        for sequence_number in rng.sample(
            ["1", "01", "2", "9", "10", "x", ""], rng.choice([0, 1, 1, 1, 2, 4])
        ):
            payment_type = rng.mostly("credit_card", EDGE_CASE_PAYMENT_TYPES, 0.5)
            installments = rng.mostly("9", EDGE_CASE_INTEGERS, 0.5)
            payments.append(
                (
                    order_id,
                    sequence_number,
                    payment_type,
                    installments,
                    rng.mostly(rng.amount(), ["9999999999.99"], 0.01),
                )
            )
        for review_id in rng.sample(
            [f"r-{order_id}", f"second-{order_id}", "shared"],
            rng.choice([0, 1, 1, 1, 2, 3]),
        ):
            answered_at = rng.time(
                datetime(2018, 6, 30, 22) + timedelta(seconds=rng.randrange(4 * 3600))
            )
            review_score = rng.mostly(str(rng.randint(1, 5)), EDGE_CASE_INTEGERS)
            reviews.append(
                (
                    review_id,
                    order_id,
                    review_score,
                    None,
                    rng.message(),
                    rng.time(delivered_at),
                    answered_at,
                )
            )
    coordinates = [
        "-23.5",
        "-23.50",
        " -46.633308 ",
        "0",
        "-0.0",
        "181",
        "1e1",
        *UNPARSEABLE_VALUES,
    ]
    zip_codes = rng.choices(["01310", "1310", "20040", "x"], k=300)
    geolocations = [
        (zip_code, *rng.choices(coordinates, k=2), None, "SP") for zip_code in zip_codes
    ]
    products = [
        (
            product_id,
            rng.mostly("casa", CATEGORIES, 0.5),
            *rng.choices(EDGE_CASE_INTEGERS, k=7),
        )
        for product_id in product_ids
    ]
    return {
        "orders": orders,
        "order_items": rng.resent(items),
        "payments": rng.resent(payments),
        "reviews": rng.resent(reviews),
        "customers": customers,
        "products": products,
        "sellers": [("s1", "01310", "cidade", "SP"), ("s2", None, None, None)],
        "geolocation": rng.resent(geolocations),
        "category_translation": list(TRANSLATIONS.items()),
    }


def _generate_csv_content(
    rng: _RandomDataGenerator, header: list[str], records: list[tuple]
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        lineterminator="\r\n",
    )
    buffer.write(rng.choice(["", "", "\ufeff", "\n", "\ufeff\r\n"]))
    writer.writerow(header)
    for record in records:
        malformed_records = [
            record[:3],
            (*record, "extra"),
            ("", *record[1:]),
            header,
            (),
            [" "],
            [""],
        ]
        writer.writerow(rng.mostly(record, malformed_records))
    content = rng.choice([buffer.getvalue(), buffer.getvalue().replace("\r\n", "\n")])
    return rng.choice([content, content.rstrip("\r\n")])


def _generate_landing_files(rng: _RandomDataGenerator) -> list[dict]:
    records_by_entity = _generate_entities(
        rng, [f"o{index}" for index in range(1900, 2100)]
    )
    contents = [
        ("orders", ""),
        ("orders", "\ufeff"),
        ("reviews", "review_id"),
        ("", "a\nb"),
        ("a/b=c%", "a\nb\n"),
    ]
    for entity in ENTITIES:
        records = (
            rng.resent(records_by_entity[entity.name])
            if entity.name != "sellers"
            else []
        )
        for start in range(0, len(records), 70):
            contents.append(
                (
                    entity.name,
                    _generate_csv_content(
                        rng, list(entity.columns), records[start : start + 70]
                    ),
                )
            )
    contents.append(contents[-1])
    files = []
    for index, (entity, content) in enumerate(contents):
        checksum = hashlib.sha256(content.encode()).hexdigest()
        files.append(
            {
                "file_path": f"{rng.choice(['in', 'In', '../up', 'ç'])}/{index}.csv",
                "entity": entity,
                "landed_at": datetime(2019, 1, rng.randint(1, 2), tzinfo=UTC),
                "content": content,
                "listed_sha256": rng.choice(
                    [checksum, f" {checksum.upper()} ", checksum[::-1], " ", None]
                ),
            }
        )
    return files


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate skewed source tables: one product is on a third of the lines, and one customer buys most products."""
    rng = _RandomDataGenerator(seed)
    records = _generate_entities(rng, [f"o{index}" for index in range(2000)])
    tables = {
        entity.table: [dict(zip(entity.columns, row)) for row in records[entity.name]]
        for entity in ENTITIES
    }
    lexicon = [
        {"term": term, "kind": kind}
        for kind, terms in LEXICON.items()
        for term in terms
    ]
    return {
        **tables,
        LEXICON_TABLE: lexicon,
        LANDING_TABLE: _generate_landing_files(rng),
    }
