import csv
import hashlib
from collections import Counter

import pytest

from quitanda import cli
from quitanda.operators.landing import parse_file_records
from quitanda.plans import analytics, analytics_sql, intake, landing, sentiment
from quitanda.settings import RecommenderSettings
from quitanda.sources.delivery import Delivery
from quitanda.sources.schemas import ENTITIES, REVIEWS
from quitanda.sources.shop import MissingSourceError, Shop
from tests.support import plain
from tests.support.tables import assert_tables_equal, rows, run_duckdb_query, write_shop


@pytest.fixture(scope="module")
def sent(spark, tiny_dir):
    tables = {
        entity.name: rows(Shop(spark, tiny_dir).table(entity.table))
        for entity in ENTITIES
    }
    # Add a synthetic review containing every character that requires CSV quoting.
    tables[REVIEWS.name].append(
        ("r", "o", "5", " C:\\ ", 'Não,\r\n"sim"\nou\\', None, None)
    )
    return tables


@pytest.fixture(scope="module")
def csv_dir(sent, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for entity in ENTITIES:
        path = folder / (
            f"{entity.name}/day 1.csv"
            if entity is REVIEWS
            else f"all_{entity.table}_2018.csv"
        )
        path.parent.mkdir(exist_ok=True)
        with path.open("w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file).writerows([entity.columns, *sent[entity.name]])
    return folder


def write_manifest(folder, path, **overrides):
    files = {
        str(file.relative_to(folder)): file.read_bytes()
        for file in folder.rglob("*.csv")
    }
    checksums = {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    path.write_text(
        "".join(
            f"{checksum}  ./{name}\n"
            for name, checksum in (checksums | overrides).items()
        )
    )
    return str(path)


@pytest.mark.parametrize("piece_bytes", [1 << 20, 300])
def test_validation_and_import_are_independent_of_chunk_size(
    spark, sent, csv_dir, tmp_path, store, configure, piece_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(60 * piece_bytes)})
    delivery = Delivery.from_folder(
        spark, str(csv_dir), write_manifest(csv_dir, tmp_path / "sums"), piece_bytes
    )
    assert rows(delivery.files, "entity", "status") == sorted(
        (entity.name, "ok") for entity in ENTITIES
    )
    assert (delivery.pieces.count() > len(ENTITIES)) == (piece_bytes == 300)
    shop = intake.import_delivery(delivery, store)
    for entity in ENTITIES:
        expected = [tuple(value or None for value in row) for row in sent[entity.name]]
        assert Counter(rows(shop.table(entity.table))) == Counter(
            set(expected) if entity.key else expected
        )
    clean_counts = rows(
        landing.landing_ingest(spark, store.folder), "entity", "clean_records"
    )
    assert dict(clean_counts) == {name: len(records) for name, records in sent.items()}


def test_checksums_and_parsing_handle_all_file_endings(spark, tmp_path):
    folder = tmp_path / "in + out 100%"
    folder.mkdir()
    bodies = ["", "a", "\n", "h\n1", "h\r\n1\r\n", "h\n\ufeffa\nb"]
    bodies += ['\r\nh\n"x\n\n""\n",y\n\n2,"\n"\n\n', 'h\n5" nail\nb\nc\r']
    for file_index, content in enumerate(bodies + ["\ufeff" + body for body in bodies]):
        (folder / f"orders {file_index}+é.csv").write_bytes(content.encode())
    delivery = Delivery.from_folder(
        spark, str(folder), write_manifest(folder, tmp_path / "sums"), piece_bytes=1
    )
    assert rows(delivery.files) == sorted(
        (path.name, "orders", "ok") for path in folder.iterdir()
    )
    assert delivery.pieces.filter("landed_at IS NULL").isEmpty()
    actual = rows(
        parse_file_records(delivery.pieces), "file_path", "piece", "position", "fields"
    )
    expected = [
        record
        for path in sorted(folder.iterdir())
        for record in plain.parse_csv_records(path.read_bytes().decode())
    ]
    assert [fields for *_, fields in actual] == expected


def test_invalid_files_and_records_are_quarantined_and_reported(
    spark, tmp_path, store, caplog
):
    folder = tmp_path / "sent"
    folder.mkdir()
    (folder / "sellers.csv").write_text(
        "seller_id\ns1,1,old,SP\ns2,short\nseller_id,a,b,c\n,1,x,SP\ns1,1,new,\n"
    )
    (folder / "translation.csv").write_text("name,english\ncasa,home\n")
    (folder / "notes.csv").write_text("note\nhello\n")
    manifest = write_manifest(
        folder,
        tmp_path / "sums",
        **{"translation.csv": "0" * 64, "orders.csv": "0" * 64},
    )
    (folder / "geolocation.csv").write_text("zip\n1,2,3,4,5\n1,2,3,4,5\n")
    imported = rows(intake.import_csv(spark, str(folder), store.folder, manifest))
    assert imported == [
        *[("geolocation", list("12345"))] * 2,
        ("shop_sellers", ["s1", "1", "new", None]),
    ]
    assert rows(store.load("quarantine/files"), "file_path", "reason") == [
        ("translation.csv", "checksum mismatch")
    ]
    reasons = [
        (2, "wrong number of fields"),
        (3, "repeated header"),
        (4, "required value missing"),
    ]
    assert rows(store.load("quarantine/records"), "position", "reason") == reasons
    assert rows(store.load("quarantine/report")) == [
        ("geolocation.csv", "geolocation", "unlisted"),
        ("notes.csv", None, "ok"),
        ("orders.csv", "orders", "absent"),
        ("translation.csv", "category_translation", "mismatch"),
    ]
    assert (
        "No usable file was delivered for: category_translation, customers, order_items, orders"
        in caplog.text
    )


def test_sentiment_requires_user_lexicon_and_reimport_overwrites_tables(
    spark, csv_dir, tmp_path, out
):
    initial_count = intake.import_csv(spark, str(csv_dir), out).count()
    with pytest.raises(MissingSourceError, match="sentiment_lexicon"):
        sentiment.review_sentiment(spark, out)
    (tmp_path / "words.csv").write_text("term,kind\nsim,positive\nnao,negator\n")
    assert (
        intake.import_csv(
            spark, str(csv_dir), out, lexicon=str(tmp_path / "words.csv")
        ).count()
        == initial_count
    )
    assert rows(
        sentiment.review_sentiment(spark, out).filter("review_id = 'r'"),
        "sentiment_score",
    ) == [(-1.0,)]


def test_scale_up_multiplies_sales_and_preserves_lookup_tables(spark, awkward_dir, out):
    intake.synthetic_scale_up(spark, awkward_dir, out, factor=4)
    monthly_rows = rows(analytics.monthly_gmv(spark, awkward_dir))
    expected = [
        (month, *(metric and 4 * metric for metric in metrics))
        for month, *metrics in monthly_rows
    ]
    assert rows(analytics.monthly_gmv(spark, out)) == expected
    for table in ("geolocation", "category_translation", "sentiment_lexicon"):
        assert rows(Shop(spark, out).table(table)) == rows(
            Shop(spark, awkward_dir).table(table)
        )


def test_cli_prints_and_saves_result(spark, tiny_dir, out, capsys):
    assert cli.main(["top_states", "--data-dir", tiny_dir, "--save", str(out)]) == 0
    assert "avg_order_value" in capsys.readouterr().out
    assert_tables_equal(
        spark.read.parquet(str(out)),
        run_duckdb_query(analytics_sql.TOP_STATES, tiny_dir),
    )


def test_cli_options_map_to_job_parameters_and_settings():
    arguments = [
        "blend_weight_sweep",
        "--data-dir",
        "shop",
        "--percentages",
        "25",
        "75",
        "--list-length",
        "5",
    ]
    expected = {
        "data_dir": "shop",
        "percentages": [25, 75],
        "settings": RecommenderSettings(list_length=5),
    }
    assert cli.build_job_kwargs(cli.build_parser().parse_args(arguments)) == expected


@pytest.mark.parametrize("task_bytes, is_shuffled", [(128 << 20, False), (1_000, True)])
def test_scale_up_shuffles_source_only_when_more_tasks_are_needed(
    spark, tmp_path, monkeypatch, task_bytes, is_shuffled
):
    shop_dir = write_shop(tmp_path / "shop", order_items=[{"order_id": "o"}])
    plans = []
    original_copies = intake.scaling.copies

    def spy_copies(df, factor):
        if "price" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_copies(df, factor)

    monkeypatch.setattr(intake, "_BYTES_PER_TASK", task_bytes)
    monkeypatch.setattr(intake.scaling, "copies", spy_copies)
    intake.synthetic_scale_up(spark, shop_dir, tmp_path / "out")
    assert ["Exchange" in plan for plan in plans] == [is_shuffled]
    assert len(set(rows(Shop(spark, tmp_path / "out").items, "order_id"))) == 3
