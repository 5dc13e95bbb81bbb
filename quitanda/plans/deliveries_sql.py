"""SQL equivalents of the ``deliveries`` outputs."""

from quitanda.plans.curated_sql import CURATED_FACT
from quitanda.plans.intake_sql import IMPORT_CTES
from quitanda.plans.recommendations_sql import RECOMMENDED_PRODUCTS
from quitanda.sources.schemas import ENTITIES, Entity


def _current_table_cte(entity: Entity) -> str:
    anti_join = (
        f"ANTI JOIN imported_{entity.table} USING ({', '.join(entity.key)})"
        if entity.key
        else ""
    )
    return f"current_{entity.table} AS (FROM {entity.table} {anti_join} UNION ALL FROM imported_{entity.table})"


def with_merged_sources(query: str) -> str:
    """Wrap ``query`` so that it reads the source tables with the landing files merged in."""
    alias_ctes = ", ".join(
        f"{entity.table} AS (FROM current_{entity.table})" for entity in ENTITIES
    )
    return f"WITH {IMPORT_CTES}, {', '.join(map(_current_table_cte, ENTITIES))} FROM (WITH {alias_ctes} FROM ({query}))"


CURRENT_FACT = with_merged_sources(CURATED_FACT)

LIST_CHANGES = f"""
SELECT customer_unique_id, model, later.products,
    CASE WHEN earlier.products IS NULL THEN 'inserted' WHEN later.products IS NULL THEN 'removed'
        WHEN earlier.products = later.products THEN 'kept' ELSE 'updated' END AS change
FROM ({RECOMMENDED_PRODUCTS}) earlier
FULL JOIN ({with_merged_sources(RECOMMENDED_PRODUCTS)}) later USING (customer_unique_id, model)"""
