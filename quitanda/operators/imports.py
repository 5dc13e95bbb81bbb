"""Validate incoming records and select the rows to upsert into a target table.

Every incoming row has a ``version``: the file's arrival time and path, and the row's position in it. A row only
overwrites an older version, so imports are idempotent and independent of file order and batching.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from quitanda.operators import landing
from quitanda.operators.relational import split_by_bloom_filter
from quitanda.sources.schemas import ENTITIES, Entity

VERSION_TYPE = (
    "STRUCT<landed_at: TIMESTAMP, file_path: STRING, piece: INT, position: INT>"
)


def _case_by_entity_sql(expr_by_entity: dict[str, str]) -> str:
    return f"CASE entity {' '.join(f'WHEN {name!r} THEN {expr}' for name, expr in expr_by_entity.items())} END"


def _select_fields_sql(entity: Entity, columns: tuple[str, ...]) -> str:
    return ", ".join(
        f"fields[{list(entity.columns).index(column)}]" for column in columns
    )


def _rejection_reason_sql(entity: Entity) -> str:
    return f"""CASE
        WHEN size(fields) != {len(entity.columns)} THEN 'wrong number of fields'
        WHEN fields[0] = '{next(iter(entity.columns))}' THEN 'repeated header'
        WHEN '' IN ({_select_fields_sql(entity, entity.key + entity.also_required)}) THEN 'required value missing'
    END"""


def validate_records(chunks: DataFrame) -> DataFrame:
    """Parse, validate and deduplicate records, returning ``entity``, ``fields``, ``version`` and ``reason``.

    Files with an unknown entity or a checksum mismatch are skipped. Rejected records have a non-null ``reason``.
    Valid records are deduplicated to the latest version per key; records without a key are all kept.
    """
    valid_chunks = chunks.filter(
        col("entity").isin([entity.name for entity in ENTITIES])
        & (col("status") != "mismatch")
    )
    records = landing.parse_file_records(valid_chunks).selectExpr(
        "entity",
        "fields",
        "struct(landed_at, file_path, piece, position) AS version",
        f"{_case_by_entity_sql({entity.name: _rejection_reason_sql(entity) for entity in ENTITIES})} AS reason",
    )
    key_sql = _case_by_entity_sql(
        {
            entity.name: f"array({_select_fields_sql(entity, entity.key)})"
            for entity in ENTITIES
            if entity.key
        }
    )
    keyed = records.selectExpr(
        "*",
        f"nvl2(reason, NULL, {key_sql}) AS key",
        "nvl2(key, NULL, version) AS place",
    )
    latest = keyed.groupBy("entity", "reason", "key", "place").agg(
        F.expr("max(struct(version, fields)) AS newest")
    )
    return latest.select("entity", "newest.fields", "newest.version", "reason")


def get_accepted_rows(records: DataFrame, entity: Entity) -> DataFrame:
    """Map one entity's accepted records from ``validate_records`` to its schema columns, keeping ``version``."""
    return landing.map_fields_to_columns(
        records.filter(f"entity = '{entity.name}' AND reason IS NULL"),
        entity,
        "version",
    )


def get_merge_key(entity: Entity) -> list[str]:
    """Return the merge key columns. Keyless entities use ``version``, so reprocessing a file adds no duplicates."""
    return list(entity.key) or ["version"]


def get_rows_to_upsert(
    incoming: DataFrame, target: DataFrame, entity: Entity
) -> DataFrame:
    """Return the incoming rows that have a new key or a newer version than the target rows with the same key.

    ``old_parts`` lists the table parts containing the rows to replace, and ``is_change`` flags whether values differ.
    """
    merge_key = get_merge_key(entity)
    row_sql = f"struct({', '.join(entity.columns)})"
    candidates, _ = split_by_bloom_filter(target, incoming, *merge_key)
    matches_by_key = candidates.join(
        incoming.select(*merge_key).distinct(), merge_key
    ).groupBy(*merge_key)
    existing = matches_by_key.agg(
        F.max("version").alias("old_version"),
        collect_set("part").alias("old_parts"),
        F.expr(f"if(count(*) = 1, max({row_sql}), NULL) AS only_row"),
    )
    upserts = incoming.join(existing, merge_key, "left").filter(
        "old_version IS NULL OR version > old_version"
    )
    return upserts.selectExpr(
        *incoming.columns,
        "old_parts",
        f"only_row IS DISTINCT FROM {row_sql} AS is_change",
    )
