"""Summary logging for jobs."""

import logging

from pyspark.sql import DataFrame, Row

log = logging.getLogger("quitanda")


def log_summary(title: str, summary: DataFrame) -> list[Row]:
    """Collect, log and return the rows of a summary. Use only for bounded results, such as totals or a top ten."""
    rows = summary.collect()
    lines = [
        "  ".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in rows
    ]
    log.info("%s", "\n  ".join([f"{title}:", *lines]))
    return rows
