"""Read and write tests for files, saved responses, snapshots, dictionary folders and CSV exports."""

import csv
import os
import random
from datetime import date, datetime, timedelta

import pytest

from advertmill import schemas
from advertmill.operators.pages import extract_raw_descriptions
from advertmill.sources.dictionaries import (
    read_dictionary_folder,
    write_dictionary_folder,
)
from advertmill.sources.exports import read_exports
from advertmill.sources.files import read_file, read_files_recursive, write_file
from advertmill.sources.saved_responses import read_saved_responses
from advertmill.sources.snapshots import read_snapshots, write_snapshots
from tests.support import (
    NOON,
    assert_same_rows,
    make_detail_page,
    list_files,
    create_df,
)


@pytest.mark.parametrize(
    ("name", "separator"), [("a.parquet", ","), ("a.csv", ","), ("a.CSV", ";")]
)
def test_file_round_trip_preserves_arbitrary_text(spark, tmp_path, name, separator):
    rng = random.Random(1)
    characters = "a ,;\"'\\\r\n\t\0\x1a#é🚀"
    texts = ["".join(rng.choices(characters, k=rng.randint(0, 6))) for _ in range(2000)]
    timestamps = [None, datetime(2024, 3, 31, 2, 30, 0, 1)]
    expected = [(a, rng.choice(timestamps), b) for a, b in zip(texts, reversed(texts))]
    df = create_df(spark, "a string, at timestamp_ntz, b string", expected)
    write_file(df, str(tmp_path / name), separator)
    assert_same_rows(
        read_file(spark, str(tmp_path / name), df.schema, separator), expected
    )


def test_csv_null_string_is_read_as_empty_by_default(spark, tmp_path):
    df = create_df(spark, "id long, a string", [(None, None)])
    path = str(tmp_path / "a.csv")
    write_file(df, path)
    assert_same_rows(read_file(spark, path, df.schema), [(None, "")])
    assert_same_rows(
        read_file(spark, path, df.schema, keep_empty=False), [(None, None)]
    )


def test_unsupported_formats_and_existing_paths_are_rejected(spark, tmp_path):
    df = spark.range(1)
    with pytest.raises(ValueError, match="'json'"):
        write_file(df, str(tmp_path / "a.json"))
    with pytest.raises(ValueError, match="'bak'"):
        read_file(spark, str(tmp_path / "a.csv.bak"), df.schema)
    with pytest.raises(ValueError, match="schema"):
        read_file(spark, str(tmp_path / "a.csv"))
    with pytest.raises(ValueError, match="'json'"):
        write_snapshots(df, str(tmp_path), "json")
    assert list_files(tmp_path) == []
    write_file(df, f"file:{tmp_path}/a.parquet")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_file(df, f"file:{tmp_path}/a.parquet")


def test_recursive_read_filters_by_prefix_and_extension(spark, tmp_path):
    for row_id, folder in enumerate(["data-a/x", "data-b/y/z", "other"]):
        spark.range(row_id, row_id + 1).write.parquet(str(tmp_path / folder))
    (tmp_path / "data-a" / "notes.txt").write_text("not Parquet")
    for prefix, expected in {"": [0, 1, 2], "data-": [0, 1], "none": []}.items():
        df = read_files_recursive(spark, str(tmp_path), spark.range(0).schema, prefix)
        assert sorted(row.id for row in df.collect()) == expected


def test_saved_responses_are_sequenced_by_modification_time(spark, tmp_path):
    (tmp_path / "job").mkdir()
    for mtime, job_id in enumerate([30, 10, 20], start=1):
        page_path = tmp_path / "job" / str(job_id)
        page_path.write_text(
            make_detail_page(0, job_id, f"Café {job_id}")["body"], "utf-8"
        )
        os.utime(page_path, (mtime, mtime))
    responses_df = read_saved_responses(spark, str(tmp_path), "job_page", first_seq=5)
    expected = [(5, 30, "Café 30"), (6, 10, "Café 10"), (7, 20, "Café 20")]
    assert_same_rows(extract_raw_descriptions(responses_df), expected)


def raw_adverts(spark, *rows):
    return create_df(spark, schemas.RAW_ADVERTS, rows)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_rerun_replaces_only_matching_snapshot_partitions(spark, tmp_path, file_format):
    root = str(tmp_path)
    tomorrow = NOON + timedelta(days=1)
    first_run_df = raw_adverts(
        spark,
        (1, 10, "Data Engineer", "Ébrine", NOON),
        (2, 10, "data-engineer", "ébrine", NOON),
        (3, 11, "data-engineer", "ébrine", tomorrow),
        (4, 12, "data-engineer", "èbrine", tomorrow),
        (5, 13, "édition", "a/b", NOON),
    )
    write_snapshots(first_run_df, root, file_format)
    rerun_df = raw_adverts(spark, (6, 14, "Data engineer", "Ébrine", tomorrow))
    write_snapshots(rerun_df, root, file_format)

    def read_seqs(prefix=""):
        return sorted(row.seq for row in read_snapshots(spark, root, prefix).collect())

    assert read_seqs() == [1, 4, 5, 6]
    assert (read_seqs("Data E"), read_seqs("é"), read_seqs("è")) == ([1, 4, 6], [5], [])
    files = tmp_path.glob(
        f"adverts/term=data-engineer/*/day=2024-06-03/*/*.{file_format}"
    )
    assert len(list(files)) == 1
    index_df = spark.read.load(f"{root}/index/run=00000002", file_format, header=True)
    assert_same_rows(index_df.selectExpr("place_slug", "int(job_id)"), [("ébrine", 14)])


def test_uncommitted_snapshot_run_is_ignored(spark, tmp_path):
    for seq in (1, 2):
        write_snapshots(
            raw_adverts(spark, (seq, seq, "term", "place", NOON)), str(tmp_path)
        )
    (tmp_path / "index" / "run=00000002" / "_SUCCESS").unlink()
    assert [row.seq for row in read_snapshots(spark, str(tmp_path)).collect()] == [1]
    write_snapshots(raw_adverts(spark, (3, 3, "other", "place", NOON)), str(tmp_path))
    assert {row.seq for row in read_snapshots(spark, str(tmp_path)).collect()} == {1, 3}


def test_snapshot_read_prunes_superseded_runs_and_other_terms(spark, tmp_path):
    tomorrow = NOON + timedelta(days=1)
    first_run_rows = [
        (1, 1, "term", "a", NOON),
        (2, 2, "term", "a", tomorrow),
        (3, 3, "other", "a", NOON),
    ]
    write_snapshots(raw_adverts(spark, *first_run_rows), str(tmp_path))
    write_snapshots(raw_adverts(spark, (4, 4, "term", "a", NOON)), str(tmp_path))
    for pruned_partition in (
        "term=term/*/day=2024-06-03/run=00000001",
        "term=other/*/*/*",
    ):
        (file,) = tmp_path.glob(f"adverts/{pruned_partition}/*.parquet")
        file.write_text("spoilt for the test, so that reading it would fail")
    assert {
        row.seq for row in read_snapshots(spark, str(tmp_path), "te").collect()
    } == {2, 4}


def test_snapshots_support_mixed_formats_and_empty_runs(spark, tmp_path):
    write_snapshots(raw_adverts(spark), str(tmp_path))
    assert read_snapshots(spark, str(tmp_path)).isEmpty()
    write_snapshots(
        raw_adverts(spark, (1, 1, "a", "", NOON), (2, 2, "b", "", NOON)), str(tmp_path)
    )
    write_snapshots(raw_adverts(spark, (3, 3, "a", "", NOON)), str(tmp_path), "csv")
    assert {row.seq for row in read_snapshots(spark, str(tmp_path)).collect()} == {2, 3}


def test_dictionary_folder_round_trip(spark, tmp_path):
    entries = [
        ("Soft skill", "a.b/é", "Z"),
        ("SOFT SKILL", "a.b/é", "Y"),
        ("K++", 'q"', "Ø"),
    ]
    write_dictionary_folder(
        create_df(spark, schemas.DICTIONARIES, entries), str(tmp_path)
    )
    assert list_files(tmp_path) == ["k++_keywords.json", "soft skill_keywords.json"]
    assert len((tmp_path / "k++_keywords.json").read_text("utf-8").splitlines()) > 1
    (tmp_path / "extra.v2.json").write_text('{"x": "X"}')
    (tmp_path / "notes.txt").write_text("not a dictionary")
    expected = [("Soft skill", "a.b/é", "Y"), ("K++", 'q"', "Ø"), ("Extra", "x", "X")]
    assert_same_rows(read_dictionary_folder(spark, str(tmp_path)), expected)
    (tmp_path / "cut.json").write_text('{"x": ')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_dictionary_folder(spark, str(tmp_path)).collect()


def test_read_exports_parses_folder_and_flags_malformed_records(spark, tmp_path):
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / "a.csv").write_bytes(
        b'\r\na,b\r\n1,"x\r\ny"\r\n\r\n2,\n3\n4,5,6'
    )
    (tmp_path / "2024" / "a.csv.bak").write_text("a,b\n9,9\n")
    records_df = read_exports(spark, str(tmp_path), ["a", "b"])
    valid_df = records_df.where("problem IS NULL").select("a", "b")
    assert_same_rows(valid_df, [("1", "x\r\ny"), ("2", None)])
    rejected_df = records_df.where("problem IS NOT NULL").select(
        "file_path", "pos", "record"
    )
    assert_same_rows(rejected_df, [("2024/a.csv", 3, "3"), ("2024/a.csv", 4, "4,5,6")])
    assert read_exports(spark, str(tmp_path), ["a", "b"], prefix="2025/").isEmpty()


def test_read_exports_reports_hidden_files(spark, tmp_path):
    for name in (
        "_old.csv",
        "_2023/x.csv",
        "in/.draft.csv",
        "10:30/a:b.csv",
        "_notes.txt",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("a,b\n1,2\n")
    records_df = read_exports(spark, str(tmp_path), ["a", "b"]).select(
        "file_path", "a", "problem"
    )
    hidden_file_rows = [
        (name, None, "hidden_file")
        for name in ("_old.csv", "_2023/x.csv", "in/.draft.csv")
    ]
    assert_same_rows(records_df, [("10:30/a:b.csv", "1", None), *hidden_file_rows])


def test_read_exports_resolves_columns_by_header_name(spark, tmp_path):
    headers = {
        "plain": "job_id,title",
        "swapped": "\ufeffName,jobId",
        "other": "job_id,place",
    }
    for name, header in headers.items():
        (tmp_path / f"{name}.csv").write_text(f"{header}\r\n1,2\r\n", "utf-8")
    column_aliases = {"job_id": ["job_id"], "title": ["title", "name"]}
    records_df = read_exports(
        spark, str(tmp_path), list(column_aliases), header_names=column_aliases
    )
    expected = [("1", "2", None), ("2", "1", None), ("1", None, "other_header")]
    assert_same_rows(records_df.select(*column_aliases, "problem"), expected)


def test_read_exports_parses_stdlib_csv_with_mixed_line_endings(spark, tmp_path):
    rng, expected = random.Random(1), []

    def generate_field():
        return "".join(rng.choices([*'a ,"\\#é\t\r\n', "\r\n"], k=rng.randint(0, 4)))

    for file_index in range(20):
        records = [
            [generate_field() for _ in range(rng.choice([0, 2, 3, 3, 4]))]
            for _ in range(50)
        ]
        expected += [
            [field or None for field in record]
            for record in records
            if len(record) == 3
        ]
        with open(
            tmp_path / f"{file_index}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            for record in (["a", "b", "c"], *records):
                csv.writer(file, lineterminator=rng.choice(["\n", "\r\n"])).writerow(
                    record
                )
    valid_df = read_exports(spark, str(tmp_path), ["a", "b", "c"]).where(
        "problem IS NULL"
    )
    assert_same_rows(valid_df.select("a", "b", "c"), expected)
