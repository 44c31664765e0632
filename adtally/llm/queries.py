"""Full-table queries for each corpus operator. Large outputs are reduced to counts and hashes for comparing runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from adtally.llm.jaccard_join import find_similarity_groups
from adtally.llm.line_dedup import drop_common_lines
from adtally.llm.neighbours import find_nearest_neighbours
from adtally.llm.packing import split_documents, pack_pieces
from adtally.llm.quality import evaluate_quality
from adtally.llm.runtime import expand_struct
from adtally.llm.sentence_pieces import encode_and_decode
from adtally.llm.substring_dedup import remove_duplicate_spans
from adtally.llm.web_archive import build_archive_index, archive_pages
from adtally.sources.feeds import read_input
from adtally.sources.scratch import create_scratch_folder


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents").select("doc_id", "text")


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its token IDs and decoded text."""
    return expand_struct(
        _read_documents(spark, data_dir), encode_and_decode("text")
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose ID is divisible by 100."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, reference distances and whether it passes the quality filter."""
    return evaluate_quality(
        read_input(spark, data_dir, "documents").select("doc_id", "text", "lang")
    ).drop("text", "lang")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token training sequences and return each piece's position."""
    pieces = split_documents(_read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity of at least 0.9 on three-word shingles."""
    return find_similarity_groups(
        _read_documents(spark, data_dir), width=3, threshold=0.9
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and return an index built by reading them back."""
    archive_dir = output_dir or create_scratch_folder(spark, "archives")
    archive_pages(read_input(spark, data_dir, "pages"), archive_dir)
    return build_archive_index(spark, archive_dir)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents and return counts and a hash of the remaining text."""
    normalized_text_expr = (
        r"btrim(regexp_replace(coalesce(text, ''), r'[ \t-\r]{2,}|[\t-\r]', ' '), ' ')"
    )
    deduplicated = remove_duplicate_spans(_read_documents(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_expr}, 256) AS kept_sha256",
    )


def common_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines found in three or more documents and return counts and a hash of the remaining text."""
    deduplicated = drop_common_lines(_read_documents(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )
