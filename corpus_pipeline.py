"""Build a training stream from raw documents: quality filtering, deduplication, decontamination and source mixing.

Every stage takes a session, the output of the previous stage, and the directory containing the ``labels`` and
``benchmark`` tables. All but the last stage return only the document columns. Nulls in ``lang``, ``source`` and
``n_chars`` pass through, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quitanda.llm import decontamination, line_runs, mixing, near_duplicates
from quitanda.llm.identity import KEY, annotate_docs, select_with_key
from quitanda.llm.jobs import sample_by_labels
from quitanda.llm.tables import read_table
from quitanda.llm.workspace import Workspace
from quitanda.operators.ranking import top_n_per_group

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _filter_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    return (
        annotate_docs(docs.select(COLUMNS), decisions.select(*KEY, "kept"), kept="kept")
        .filter("kept")
        .select(COLUMNS)
    )


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled good. Keep all if there are no labels.

    Null and empty texts have a neutral weight, and duplicate rows are kept or dropped together.
    """
    return _filter_kept_docs(
        docs, sample_by_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and recompute ``n_chars`` for modified texts.

    Documents that become blank are dropped. Documents that had no text to begin with are kept, as are duplicate rows.
    """
    cleaned = line_runs.delete_repeated_runs(docs.select(COLUMNS))
    recounted = cleaned.withColumn(
        "n_chars", expr("if(size(deleted_runs) = 0, n_chars, length(text))")
    )
    return recounted.filter(r"size(deleted_runs) = 0 OR text RLIKE '\\S'").select(
        COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of documents linked by 80% overlap in five-word shingles.

    Texts without words never match and are kept. Distinct texts with a shared or null id are evaluated separately.
    """
    representatives = _filter_kept_docs(
        docs, near_duplicates.group_near_duplicates(docs)
    )
    return top_n_per_group(
        select_with_key(representatives, *COLUMNS),
        KEY,
        ["source", "lang", "n_chars"],
        1,
    ).select(COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and empty texts count as uncontaminated."""
    flagged = decontamination.flag_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, weighted by the square root of their size, keeping every document.

    Ordering the result by ``position`` gives the training stream. Each source starts at its ``target_share``. Once a
    source is exhausted, the others continue in proportion, so the surplus of a large source comes last. Documents with
    a null source are treated as a separate source, and each duplicate row gets its own position.
    """
    mixed = mixing.interleave(
        docs.select(COLUMNS), mixing.compute_temperature_weights(docs)
    )
    return mixed.select(*COLUMNS, "target_share", "slot", "position")


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    raw_docs = docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in STAGES:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            if previous_docs is not raw_docs:
                workspace.release(previous_docs)
        return workspace.keep(docs)
