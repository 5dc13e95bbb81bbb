"""Jobs that run each operator with its production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quitanda.llm import (
    decontamination,
    html_text,
    importance,
    line_runs,
    mixing,
    near_duplicates,
    neighbours,
    perplexity,
    personal_data,
    pitman_yor,
)
from quitanda.llm.chat_layouts import rows_to_json_records
from quitanda.llm.chat_template import format_chats
from quitanda.llm.identifiers import IDENTIFIER, KINDS
from quitanda.llm.identity import KEY
from quitanda.llm.tables import read_table


def sample_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Resample towards the documents labelled good, keeping the fraction estimated to be good from the labels."""
    target = importance.select_target_docs(docs, labels)
    return importance.resample(
        docs, target, importance.estimate_good_share(docs, labels)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Pitman-Yor model trained on 80% of them. The rest are flagged as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out_sql = "crc32(string(doc_id)) % 5 <=> 1"
    scores = perplexity.score(
        docs, pitman_yor.fit(docs.filter(f"NOT ({held_out_sql})"))
    )
    return scores.selectExpr(
        "doc_id", f"{held_out_sql} AS held_out", "* EXCEPT (doc_id)"
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to those labelled good, and flag the ones kept by resampling."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return sample_by_labels(docs, labels).drop(*KEY)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, stripping menus, adverts, comments and markup."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and report the lines deleted from each document."""
    deduplicated = line_runs.delete_repeated_runs(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "text",
        "bigint(length(text)) AS n_chars",
        "aggregate(deleted_runs, 0L, (lines, run) -> lines + run.last_line - run.first_line + 1) AS n_deleted_lines",
        "deleted_runs",
        "longest_shared_run",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Group documents that share 80% of their shingles, and keep the first of each group."""
    settings = near_duplicates.NearDuplicateSettings(shingle_words=shingle_words)
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents"), settings
    ).drop(*KEY)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report the item with the highest coverage."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    ).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of the fixed-format spans."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    *fixed_format_counts, identifier_count = (
        f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in KINDS
    )
    seed_spans_sql = f"filter(spans, span -> span.kind != '{IDENTIFIER}')"
    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *fixed_format_counts,
        f"sha2({format_spans_sql(seed_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        identifier_count,
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(f"vec_id % {query_every} = 0")
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with loss spans. Very long conversations are split into parts."""
    records = rows_to_json_records(read_table(spark, data_dir, "conversations"))
    return format_chats(records).select("conv_id", "part", "formatted", "loss_spans")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a stream that weights sources by the square roots of their sizes."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.interleave(docs, mixing.compute_temperature_weights(docs))
