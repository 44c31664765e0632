"""Check CSV parsing against Python's csv module and verify export round trips. The malformed files are synthetic."""

import csv
import io
import random
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adtally.crosscheck import build_standalone_sql
from adtally.functions.cells import MISSING_TOKENS
from adtally.plans.queries import refresh_from_csv
from adtally.sources import csv_parts, queries
from adtally.sources.csv_export import export_csv
from adtally.sources.feeds import ADS, FEEDS, STORE, Feed
from adtally.sources.landing import load_feed
from adtally.sources.releases import begin_release, get_current_release
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.exports import DEFAULT_RECEIVED_AT, table, write_exports

HEADER = ",".join(field.header for field in STORE.fields)
EDGE_CASE_CSV_TEXTS = [
    f'\ufeff{HEADER}\r\n\r\n"A, ""B""",1-1-2026,"7\r\n\r\n8",NA,"",  x ,"null",1\r\nshort,1\r\n""\r\n \r\n',
    f'\n"Note\nline",Orders,{HEADER}\nn,2,b,d,o,c,r,5,0,ignored\nn,2,b,d,o,c,r,5,0,1,',
    f'\ufeff"Data Source name"{HEADER.removeprefix("Data Source name")}\n,,,,,,,\na\\,"b\\",c',
    HEADER,
    HEADER,
    HEADER.replace(",", ";") + "\na;b",
    HEADER.replace("Orders", "orders"),
    "\ufeff\r\n\n",
    "",
    None,
    None,
]


def parse_csv_records(text: str | None) -> list[list[str]]:
    return [
        record
        for record in csv.reader(
            io.StringIO((text or "").removeprefix("\ufeff"), newline="")
        )
        if record
    ]


def expected_rows(file_id: int, text: str | None, feed: Feed) -> list[tuple]:
    header, *records = parse_csv_records(text) or [[]]
    if not {field.header for field in feed.fields} <= set(header):
        return []
    padded = [
        record + [""] * len(header) for record in records if len(record) <= len(header)
    ]
    projected = (
        [record[header.index(field.header)] for field in feed.fields]
        for record in padded
    )
    return [
        (file_id, *(None if cell in MISSING_TOKENS else cell for cell in cells))
        for cells in projected
    ]


def expected_validation_result(upload: dict) -> tuple:
    feed = {feed.name: feed for feed in FEEDS}.get(upload["feed"])
    header, *records = parse_csv_records(upload["csv_text"]) or [None]
    if feed is None or header is None:
        return "empty" if feed else "unknown_feed", None, None, None, None
    if missing := sorted({field.header for field in feed.fields} - set(header)):
        return "missing_columns", "|".join(missing), None, None, None
    length_diffs = [len(record) - len(header) for record in records]
    return (
        "ok",
        None,
        len(records),
        sum(diff < 0 for diff in length_diffs),
        sum(diff > 0 for diff in length_diffs),
    )


@pytest.fixture(scope="module")
def uploads(small_dir) -> list[dict]:
    sample_uploads = (
        pq.read_table(f"{small_dir}/export_files.parquet")
        .drop_columns("received_at")
        .to_pylist()
    )
    edge_cases = [("store", text) for text in EDGE_CASE_CSV_TEXTS] + [
        ("ads", HEADER),
        ("../other", HEADER),
    ]
    return sample_uploads + [
        {"file_id": -i, "feed": feed, "file_name": "../odd name*.gz", "csv_text": text}
        for i, (feed, text) in enumerate(edge_cases)
    ]


@pytest.fixture(scope="module")
def uploads_dir(uploads, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("uploads")
    pq.write_table(pa.Table.from_pylist(uploads), directory / "export_files.parquet")
    return str(directory)


@pytest.mark.parametrize(
    ("feed", "query"),
    [(ADS, queries.read_ad_csv_files), (STORE, queries.read_store_csv_files)],
)
def test_every_record_is_loaded_or_rejected(
    spark, uploads, uploads_dir, tmp_path, feed, query
):
    feed_uploads = [upload for upload in uploads if upload["feed"] == feed.name]
    expected = [
        row
        for upload in feed_uploads
        for row in expected_rows(upload["file_id"], upload["csv_text"], feed)
    ]
    assert_same_rows(query(spark, uploads_dir, str(tmp_path)), expected)

    expected_rejects = []
    for upload in feed_uploads:
        status, *_, num_long_records = expected_validation_result(upload)
        reasons = ["too_many_cells"] * num_long_records if status == "ok" else [status]
        expected_rejects += [(upload["file_id"], reason) for reason in reasons]
    rejects_df = get_current_release(spark, str(tmp_path)).read(f"{feed.name}_rejects")
    assert_same_rows(rejects_df.select("file_id", "reason"), expected_rejects)


def test_every_file_has_a_validation_result(spark, uploads, uploads_dir):
    def find_original_file_id(upload: dict) -> int | None:
        identical_uploads = [
            other
            for other in uploads
            if (other["feed"], other["csv_text"])
            == (upload["feed"], upload["csv_text"])
        ]
        first_id = min(other["file_id"] for other in identical_uploads)
        return (
            None
            if upload["csv_text"] is None or first_id == upload["file_id"]
            else first_id
        )

    expected = [
        (
            upload["file_id"],
            upload["feed"],
            *expected_validation_result(upload),
            find_original_file_id(upload),
        )
        for upload in uploads
    ]
    assert_same_rows(queries.validate_csv_files(spark, uploads_dir), expected)


def build_export_rows(uploads: list[dict], feed: Feed) -> list[tuple]:
    """Convert valid CSV records to the feed's export rows, serializing all extra fields into the last extra column."""
    required_headers = [field.header for field in feed.fields]
    rows = []
    for upload in uploads:
        if (
            upload["feed"] == feed.name
            and expected_validation_result(upload)[0] == "ok"
        ):
            header, *records = parse_csv_records(upload["csv_text"])
            for record in (record for record in records if len(record) <= len(header)):
                first_cell_by_header = dict(
                    reversed(list(zip_longest(header, record, fillvalue="")))
                )
                cells = {
                    name: cell
                    for name, cell in first_cell_by_header.items()
                    if cell not in MISSING_TOKENS
                }
                values = [cells.pop(name, None) for name in required_headers] + (
                    [None] if feed is ADS else []
                )
                rows.append((*values, str(sorted(cells.items())), DEFAULT_RECEIVED_AT))
    return rows


def test_refresh_from_csv_matches_single_batch_cleaning(
    spark, uploads, uploads_dir, tmp_path
):
    exports_dir = write_exports(
        tmp_path, build_export_rows(uploads, ADS), build_export_rows(uploads, STORE)
    )
    assert_matches_sql(
        refresh_from_csv(spark, uploads_dir),
        build_standalone_sql("control_totals"),
        exports_dir,
    )


def write_landing_files(landing_dir: Path, texts: list[str]) -> str:
    (landing_dir / "store").mkdir(parents=True)
    for file_id, text in enumerate(texts):
        (landing_dir / "store" / f"{file_id}_an upload.csv").write_bytes(text.encode())
    return str(landing_dir)


def test_large_files_parse_correctly_when_split_inside_quoted_fields(
    spark, tmp_path, with_settings
):
    with_settings(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )
    lines = (
        (
            f'b,d,{n},"two\r\n\n""{n}""\nlines",r,1,0,"1\n"'
            if n % 3
            else f"b,d,{n},c,r,1,0,1"
        )
        for n in range(200)
    )
    texts = ["\r\n".join([HEADER, *lines]), *filter(None, EDGE_CASE_CSV_TEXTS)]
    raw_df = load_feed(
        write_landing_files(tmp_path / "in", texts),
        STORE,
        begin_release(spark, str(tmp_path / "out")),
        whole_file_bytes=2,
    )
    expected = [
        row
        for file_id, text in enumerate(texts)
        for row in expected_rows(file_id, text, STORE)
    ]
    assert_same_rows(raw_df.drop("spare_cells"), expected)


def test_split_and_whole_file_reads_match_on_malformed_quotes(
    spark, tmp_path, with_settings, monkeypatch
):
    with_settings(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 0}
    )
    monkeypatch.setattr(csv_parts, "LINES_PER_PART", 7)
    rng = random.Random(1)
    stray_quote_csv = (
        f"{HEADER}\n"
        + 'b,d,1,5" screen,r,1,0,1\nb,d,2,"one\ntwo\nthree",r,1,0,1\n' * 30
    )
    long_field_csv = (
        f'{HEADER}\nb,d,1,"{"line\n" * 300}",r,1,0,1\nb,"never closed,2\n'
        + "b,d,3,c,r,1,0,1\n" * 60
    )
    random_texts = [
        "".join(rng.choices(['"', '"', '""', ",", "\n", "\n", "\r\n", "ab"], k=500))
        for _ in range(25)
    ]
    landing_dir = write_landing_files(
        tmp_path / "in",
        [
            stray_quote_csv,
            long_field_csv,
            *(f"{'\n' * 400}{HEADER}\n{text}" for text in random_texts),
        ],
    )
    whole_release, split_release = (
        begin_release(spark, str(tmp_path / name)) for name in ("whole", "split")
    )
    split_df = load_feed(landing_dir, STORE, split_release, whole_file_bytes=2)
    assert_same_rows(split_df, load_feed(landing_dir, STORE, whole_release))
    assert_same_rows(
        split_release.read("store_rejects"), whole_release.read("store_rejects")
    )
    assert_same_rows(
        split_df.filter("file_id = 0").drop("spare_cells"),
        expected_rows(0, stray_quote_csv, STORE),
    )
    assert split_df.filter("file_id = 1").count() == 62


def test_part_size_is_bounded_for_oversized_quoted_field(
    spark, tmp_path, with_settings, monkeypatch
):
    with_settings(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    monkeypatch.setattr(csv_parts, "LONGEST_CELL_BYTES", 2000)
    landing_dir = write_landing_files(
        tmp_path, [f'{HEADER}\n"opens\n{"b,d,3,c,r,1,0,1\n" * 1000}closes"\n']
    )
    parts_df = csv_parts.split_into_parts(
        spark.read.text(f"{landing_dir}/store", lineSep="\n")
    )
    max_length, num_records = parts_df.selectExpr(
        "max(length(csv_text))", "sum(regexp_count(csv_text, 'b,d,3'))"
    ).first()
    assert max_length < 2000 and num_records == 1000


def test_unclosed_quote_does_not_affect_other_files(spark, tmp_path):
    texts = [f'{HEADER}\n"never closed,d,1,c,r,1,0,1\n', f"{HEADER}\nb,d,2,c,r,1,0,1\n"]
    release = begin_release(spark, str(tmp_path / "out"))
    raw_df = load_feed(write_landing_files(tmp_path / "in", texts), STORE, release)
    assert_same_rows(
        raw_df.filter("file_id = 1").drop("spare_cells"),
        expected_rows(1, texts[1], STORE),
    )
    assert release.read("store_rejects").isEmpty()


def test_csv_export_round_trip(spark, tmp_path):
    names = [
        "a,b",
        'say "hi"',
        '""',
        '"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "back\\",
        '\\"',
        " pad ",
        "#1",
        "null",
        "त्योहार 🔥",
    ]
    amounts = {
        1.005: "1.01",
        -2.675: "-2.68",
        -0.001: "0.00",
        1e12: "1000000000000.00",
        None: None,
    }
    rows = [(name, amount) for name in names for amount in amounts]
    release = begin_release(spark, str(tmp_path))
    exported_df = export_csv(
        table(spark, "name string, amount double", rows), release, "rows"
    )
    assert_same_rows(exported_df, [(name, amounts[amount]) for name, amount in rows])
    (file,) = Path(release.table_path("rows")).glob("*.csv")
    expected_records = [
        ["name", "amount"],
        *([name, amounts[amount] or ""] for name, amount in rows),
    ]
    assert parse_csv_records(file.read_bytes().decode()) == expected_records
