"""SQL equivalents of the ``intake`` jobs."""

from quitanda.operators.scaling import ID_PARENT_TABLES
from quitanda.plans.landing_sql import CHECKSUM_AUDIT, RECORD_CTES, entity_columns_sql
from quitanda.sources.schemas import ENTITIES, Entity


def _imported_table_cte(entity: Entity) -> str:
    not_null_condition = " AND ".join(
        f"{column} IS NOT NULL" for column in entity.key + entity.also_required
    )
    dedup_window = f"PARTITION BY {', '.join(entity.key)} ORDER BY landed_at DESC, file_path DESC, position DESC"
    return f"""imported_{entity.table} AS (
    SELECT {", ".join(entity.columns)} FROM (SELECT *, {entity_columns_sql(entity, "fields")} FROM sound_records)
    WHERE entity = '{entity.name}' AND len(fields) = {len(entity.columns)}
        AND fields[1] != '{next(iter(entity.columns))}' AND {not_null_condition}
    {f"QUALIFY row_number() OVER ({dedup_window}) = 1" if entity.key else ""}
)"""


def _tripled_id_counts_sql(table: str, column: str) -> str:
    is_unmatched = (
        f"{column} NOT IN (SELECT {column} FROM {ID_PARENT_TABLES[column] or table})"
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, 3 * count(*) AS row_count,
    3 * count(DISTINCT {column}) AS distinct_ids, 3 * count(*) FILTER ({is_unmatched}) AS unmatched_rows FROM {table}"""


# Defines an ``imported_<table>`` CTE per table, containing the rows imported from the landing files.
IMPORT_CTES = f"""{RECORD_CTES},
sound_records AS MATERIALIZED (
    SELECT entity, file_path, landed_at, position, fields FROM records
    WHERE file_path IN (SELECT file_path FROM ({CHECKSUM_AUDIT}) WHERE status != 'mismatch')
),
{", ".join(map(_imported_table_cte, ENTITIES))}"""

IMPORTED_ROWS = f"WITH {IMPORT_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT '{entity.table}' AS table_name, [{', '.join(entity.columns)}] AS fields FROM imported_{entity.table}"
    for entity in ENTITIES
)

TRIPLED_ID_COUNTS = "\nUNION ALL ".join(
    _tripled_id_counts_sql(entity.table, column)
    for entity in ENTITIES
    for column in entity.columns
    if column in ID_PARENT_TABLES
)
