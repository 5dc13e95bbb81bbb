"""SQL equivalents of the ``landing`` jobs."""

from quitanda.plans.shared_sql import amount, time
from quitanda.sources.schemas import (
    ENTITIES,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    REVIEWS,
    Entity,
)

# Parses each record after the file header into raw ``fields`` and sanitised, single-line ``safe_fields``.
RECORD_CTES = r"""
file_records AS (
    SELECT *, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '("[^"]*"|[^"\r\n])+') AS written
    FROM landing_files
),
numbered_records AS (
    SELECT entity, file_path, landed_at, unnest(written) AS record, generate_subscripts(written, 1) AS position
    FROM file_records
),
records AS (
    SELECT *,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
        ] AS fields,
        [translate(regexp_replace(field, '\r\n|\r|\n', ' ', 'g'), '"\', '''/') FOR field IN fields] AS safe_fields
    FROM numbered_records WHERE position > 1
)"""


def entity_columns_sql(entity: Entity, fields_column: str) -> str:
    """Build a SELECT list that maps an array of fields to the entity's columns."""
    return ", ".join(
        f"nullif({fields_column}[{position}], '') AS {column}"
        for position, column in enumerate(entity.columns, start=1)
    )


LANDING_COUNTS = f"""WITH {RECORD_CTES},
entities AS (SELECT unnest({[entity.name for entity in ENTITIES]}) AS entity)
SELECT entity, count(file_path) AS files, coalesce(sum(strlen(content)), 0)::BIGINT AS raw_bytes,
    coalesce(sum(len(string_split(content, chr(10))) - 1), 0)::BIGINT AS raw_lines,
    (SELECT count(*) FROM records WHERE records.entity = entities.entity) AS clean_records,
    if(count(file_path) > 0, 'stored', 'missing') AS status
FROM entities LEFT JOIN landing_files USING (entity) GROUP BY entity"""

CLEAN_LAYER_RECORDS = f"""WITH {RECORD_CTES}
SELECT entity, file_path, len(fields)::INTEGER AS n_fields,
    array_to_string([if(contains(field, ','), '"' || field || '"', field) FOR field IN safe_fields], ',') AS clean_line
FROM records"""

CHECKSUM_AUDIT = """
SELECT file_path, entity, strlen(content) AS size_bytes,
    CASE WHEN coalesce(trim(listed_sha256, ' '), '') = '' THEN 'unlisted'
        WHEN lower(trim(listed_sha256, ' ')) = sha256(content) THEN 'ok' ELSE 'mismatch' END AS status
FROM landing_files"""

RAW_REVIEWS = f"WITH {RECORD_CTES} SELECT file_path, {entity_columns_sql(REVIEWS, 'fields')} FROM records WHERE entity = 'reviews'"

_TABLE_COLUMNS = ", ".join(
    f"('{entity.name}', '{column}', {position})"
    for entity in ENTITIES
    if entity is not GEOLOCATION
    for position, column in enumerate(entity.columns, start=1)
)

NON_NULL_COUNTS = f"""WITH {RECORD_CTES}, declared(entity, column_name, place) AS (VALUES {_TABLE_COLUMNS})
SELECT entity, column_name, count(record) AS row_count, count(nullif(safe_fields[place], '')) AS filled_values
FROM declared LEFT JOIN records USING (entity) GROUP BY entity, column_name"""

LANDED_MONTHLY_GMV = f"""WITH {RECORD_CTES},
landed_orders AS (SELECT {entity_columns_sql(ORDERS, "safe_fields")} FROM records WHERE entity = 'orders'),
landed_items AS (SELECT {entity_columns_sql(ITEMS, "safe_fields")} FROM records WHERE entity = 'order_items')
SELECT strftime({time("order_purchase_timestamp")}, '%Y-%m') AS purchase_month, count(DISTINCT order_id) AS orders,
    count(*) AS items, sum({amount("price")} + {amount("freight_value")})::DECIMAL(18, 2) AS gmv
FROM landed_items JOIN landed_orders USING (order_id)
WHERE {amount("price")} > 0 AND purchase_month IS NOT NULL AND trim(order_status, ' ') = 'delivered'
GROUP BY purchase_month"""
