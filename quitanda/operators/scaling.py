"""Scale up a marketplace dataset by replicating it with disjoint ids, and profile ids to verify referential integrity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quitanda.operators.relational import union_by_name
from quitanda.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS, SELLERS

# Maps each id column to its parent table, or None if it has no parent.
ID_PARENT_TABLES = {
    "order_id": ORDERS.table,
    "customer_id": CUSTOMERS.table,
    "product_id": PRODUCTS.table,
    "seller_id": SELLERS.table,
    "customer_unique_id": None,
    "review_id": None,
}


def get_id_columns(rows: DataFrame) -> list[str]:
    """Return the names of the table's id columns."""
    return [column for column in rows.columns if column in ID_PARENT_TABLES]


def copies(rows: DataFrame, factor: int) -> DataFrame:
    """Replicate each row ``factor`` times. New ids hash the copy number and original id, so no mapping table is needed."""
    replicated = rows.withColumn("copy", expr(f"explode(sequence(1, {factor}))"))
    new_ids = {
        name: expr(f"md5(concat(copy, ':', {name}))") for name in get_id_columns(rows)
    }
    return replicated.withColumns(new_ids).drop("copy")


def profile_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct ids and orphaned rows (id missing from the parent table) per table and id column.

    A single aggregation per id column counts its occurrences across all tables, so no join is needed.
    """

    def profile_id_column(column: str, parent_table: str | None) -> DataFrame:
        table_names = [name for name, rows in tables.items() if column in rows.columns]
        occurrences = union_by_name(
            tables[name].selectExpr(f"{column} AS id", f"'{name}' AS name")
            for name in table_names
        )
        per_id = occurrences.groupBy("id").agg(
            *(expr(f"count_if(name = '{name}') AS {name}") for name in table_names)
        )
        count_exprs = (f"""struct(
                '{name}' AS table_name, '{column}' AS column_name, coalesce(sum({name}), 0) AS row_count,
                count_if({name} > 0 AND id IS NOT NULL) AS distinct_ids,
                coalesce(sum({name}) FILTER (WHERE {parent_table or name} = 0), 0) AS unmatched_rows
            )""" for name in table_names)
        return per_id.selectExpr(
            f"array({', '.join(count_exprs)}) AS counts"
        ).selectExpr("inline(counts)")

    return union_by_name(
        profile_id_column(column, parent_table)
        for column, parent_table in ID_PARENT_TABLES.items()
    )
