"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

type Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "  two   words \n",
    "no break spaces \u0085 ÄÖÜ äöü İ \x1c",
    "日本語のテキスト 🙂🙂 é \U000e0041",
    "<s> </s> <unk> <0x41> <|endoftext|> ▁▁mark it's we'll 12345",
    "nul\x00byte\r\nline\n\n\n",
]
# Column names that collide with the operators' intermediate or output columns.
CLASHING_NAMES = """hash key rank position line start length block row whole _doc_id _keep _spans _record _first _copy
    _edits text_hash n_words n_lines kept n_tokens sequence_id component_id payload part leaf a.b""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int, vocabulary: int = 50_000) -> str:
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CLASHING_NAMES if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[Document], n_partitions: int = 3
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(n_partitions))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
