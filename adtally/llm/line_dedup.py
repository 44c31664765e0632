"""Deduplicate lines shared by many documents, such as menus and licence notices, using only built-in functions.

Line hashes are range-partitioned and sorted by document and position, so each line's first occurrence is processed
before its duplicates. The keep/drop flags are joined back to the documents as compressed bitmaps, which are computed
without shuffling any line text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from adtally.llm.runtime import unique_column_name, checkpoint_to_storage, expand_struct
from adtally.operators.frames import aggregate
from adtally.session import get_shuffle_partitions

LINES_EXPR = r"split(coalesce(text, ''), '\n', -1)"
WHITE_SPACE = r"' \t\n\u000B\u000C\r'"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD_BITS = 64


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the 128-bit hash, document and position of each normalized line of at least ``min_chars`` characters."""
    lines = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "text"
    )
    lines = lines.selectExpr(
        "doc_id", "text_hash", f"posexplode({LINES_EXPR}) AS (position, line)"
    )
    lines = lines.withColumn("line", expr(f"btrim(line, {WHITE_SPACE})")).filter(
        f"length(line) >= {min_chars:d}"
    )
    # lower() is much faster than translate(), but on non-ASCII text it would also change characters outside A-Z.
    key_expr = f"IF(length(line) = octet_length(line), lower(line), translate(line, '{ASCII_UPPERCASE}', '{ASCII_UPPERCASE.lower()}'))"
    keyed = lines.withColumn("key", expr(key_expr))
    return keyed.selectExpr(
        "xxhash64(key) AS high",
        "xxhash64(1, key) AS low",
        "doc_id",
        "text_hash",
        "position",
    )


def _rank_documents(lines: DataFrame, salt_expr: str) -> DataFrame:
    """Add each document's dense ``rank`` within its line key and salt bucket (``lane``), by descending ``doc_id``."""
    partitioned = lines.withColumn("lane", expr(salt_expr)).repartitionByRange(
        "high", "low", "lane"
    )
    ordered = partitioned.sortWithinPartitions(
        "high", "low", "lane", desc("doc_id"), "position"
    )
    return ordered.withColumn(
        "rank",
        expr("dense_rank() OVER (PARTITION BY high, low, lane ORDER BY doc_id DESC)"),
    )


def _find_lines_to_drop(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Find the duplicate lines to drop, salting each key into as many buckets as shuffle partitions to avoid skew.

    Lines outside the top ``min_docs`` documents of their bucket are always dropped. The few remaining lines are
    re-ranked in a single bucket per key.
    """
    n_buckets = get_shuffle_partitions(docs.sparkSession)
    salted = _rank_documents(
        checkpoint_to_storage(_hash_lines(docs, min_chars)),
        f"int(pmod(xxhash64(doc_id), {n_buckets}))",
    )
    reranked = _rank_documents(salted, f"IF(rank <= {min_docs:d}, -1, lane)")
    with_doc_counts = reranked.selectExpr(
        "*", "max(rank) OVER (PARTITION BY high, low, lane) AS holders"
    )
    return with_doc_counts.filter(f"lane >= 0 OR rank > 1 AND holders >= {min_docs:d}")


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``keep`` bitmap for each document with lines to drop.

    The bitmap is run-length encoded in 64-bit words, one bit per line. Each entry holds a count of all-ones words
    (``all_kept``), followed by one literal word (``bits``), least significant bit first, with bits set for the lines
    to keep. Lines after the last entry are also kept.
    """
    words = aggregate(
        _find_lines_to_drop(docs, min_chars, min_docs),
        ["doc_id", "text_hash", f"int(position DIV {WORD_BITS}) AS word"],
        f"~bit_or(shiftleft(1L, position % {WORD_BITS})) AS bits",
    )
    words_by_doc = aggregate(
        words,
        ["doc_id", "text_hash"],
        "sort_array(collect_list(struct(word, bits))) AS words",
    )
    return words_by_doc.selectExpr(
        "doc_id",
        "text_hash",
        """transform(words, (this, i) ->
               struct(this.word - coalesce(get(words, i - 1).word, -1) - 1 AS all_kept, this.bits AS bits)) AS keep""",
    )


def _apply_bitmap(bitmap_col: str) -> Column:
    keep_flags = f"""flatten(transform({bitmap_col}, entry ->
        array_repeat(true, {WORD_BITS} * entry.all_kept)
        || transform(sequence(0, {WORD_BITS - 1}), bit -> bit_get(entry.bits, bit) = 1)))"""
    filtered_text = rf"array_join(zip_with({LINES_EXPR}, {keep_flags}, (line, stays) -> IF(stays IS FALSE, NULL, line)), '\n')"
    return expr(
        f"""struct(
            IF({bitmap_col} IS NULL, text, {filtered_text}) AS text,
            bigint(size({LINES_EXPR})) AS n_lines,
            coalesce(aggregate({bitmap_col}, 0L, (total, entry) -> total + bit_count(~entry.bits)), 0) AS n_dropped)"""
    )


def drop_common_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing ASCII letters. A normalized line of at least
    ``min_chars`` code points that appears in at least ``min_docs`` documents is kept only in the document with the
    largest ``doc_id``, which retains all its occurrences.

    Each input row produces one output row. Other columns are preserved, except that any named like the added columns
    are overwritten. A null or empty text counts as one empty line and is left unchanged. Rows that share a ``doc_id``
    count as one document; rows with a null ``doc_id`` are excluded from deduplication and keep their text.
    """
    doc_id_col, text_hash_col, bitmap_col = (
        unique_column_name(docs, name) for name in ("_doc_id", "_text_hash", "_keep")
    )
    bitmaps = build_keep_bitmaps(docs, min_chars, min_docs).toDF(
        doc_id_col, text_hash_col, bitmap_col
    )
    with_bitmaps = docs.join(
        bitmaps,
        expr(f"doc_id = {doc_id_col} AND xxhash64(text) = {text_hash_col}"),
        "left",
    )
    return expand_struct(with_bitmaps, _apply_bitmap(bitmap_col)).drop(
        doc_id_col, text_hash_col, bitmap_col
    )
