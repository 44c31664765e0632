"""From raw documents to packed training sequences: filter, deduplicate at three scales, tokenize and pack.

Every stage's result is written as Parquet and read again by the next, so a failure repeats only one stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from adtally.llm.jaccard_join import drop_near_duplicates
from adtally.llm.line_dedup import drop_common_lines
from adtally.llm.packing import split_documents, pack_pieces
from adtally.llm.quality import evaluate_quality
from adtally.llm.runtime import checkpoint_to_storage
from adtally.llm.substring_dedup import remove_duplicate_spans
from adtally.session import get_session
from adtally.sources.feeds import read_input
from adtally.sources.files import qualify_path
from adtally.sources.releases import begin_release, find_completed_release


def _with_row_struct(docs: DataFrame, key: str) -> DataFrame:
    """Select ``key`` and ``text``, nesting the original columns in ``row`` so an operator can't overwrite them."""
    return docs.select(key, "text", struct("*").withField("text", lit("")).alias("row"))


def _rows(docs: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct, updating ``text`` and ``n_chars`` from the current text."""
    row_struct = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    return docs.select(row_struct.alias("row")).select("row.*")


def _drop_emptied_docs(docs: DataFrame, removed_count_column: str) -> DataFrame:
    """Drop documents that deduplication left empty or whitespace-only."""
    return docs.filter(
        (col(removed_count_column) == 0) | col("text").rlike(r"[^ \t-\r]")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and short texts.

    Duplicate rows are either all kept or all dropped.
    """
    return _rows(evaluate_quality(_with_row_struct(docs, "lang")).filter("kept"))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by at least three documents, keeping them only in the last document.

    Rows with null or empty text or no ID are retained.
    """
    return _rows(
        _drop_emptied_docs(
            drop_common_lines(_with_row_struct(docs, "doc_id")), "n_dropped"
        )
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Rows with no words or no ID are retained.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate shared 13-word spans, keeping them only in the first document.

    Rows with null or empty text or no ID are retained.
    """
    return _rows(
        _drop_emptied_docs(
            remove_duplicate_spans(_with_row_struct(docs, "doc_id")), "n_removed"
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token IDs and assign each a position in a 1,024-token sequence.

    Null text yields only the end-of-text token.
    """
    return pack_pieces(split_documents(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs


def _collect_totals(df: DataFrame, is_packed: bool) -> dict[str, int]:
    if is_packed:
        agg_exprs = (
            "count(*) AS pieces",
            "count_if(offset = 0) AS sequences",
            "coalesce(sum(length), 0) AS tokens",
        )
    else:
        agg_exprs = "count(*) AS documents", "coalesce(sum(n_chars), 0) AS chars"
    return df.selectExpr(*agg_exprs).first().asDict()


def publish(
    spark: SparkSession, data_dir: str, output_dir: str, run_name: str | None = None
) -> dict[str, dict[str, int]]:
    """Like ``run``, but publish every stage's output and return the output counts per stage.

    Each stage publishes a table named after it as a release of ``output_dir/<name>``. Rerunning with the same
    ``run_name`` skips stages that the run already completed from the same source. A run name therefore identifies
    one version of the input; use a new name, or none, when the documents change.
    """
    docs = read_input(spark, data_dir, "documents")
    source = qualify_path(spark, data_dir)
    totals = {}
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        release = find_completed_release(spark, stage_dir, run_name)
        if release is None or release.details()["source"] != source:
            release = begin_release(spark, stage_dir, run_name)
            output_df = release.write(name, stage(spark, docs, data_dir))
            release.publish(
                source=source,
                left=_collect_totals(output_df, is_packed=stage is pack_sequences),
            )
        docs, source, totals[name] = (
            release.read(name),
            qualify_path(spark, release.path),
            release.details()["left"],
        )
    return totals


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="gets a subfolder for each stage")
    parser.add_argument("--run-name", help="lets a stopped run go on where it was")
    for name, totals in publish(
        **vars(parser.parse_args(argv)), spark=get_session()
    ).items():
        print(
            f"{name}:", ", ".join(f"{count:,} {unit}" for unit, count in totals.items())
        )


if __name__ == "__main__":
    main()
