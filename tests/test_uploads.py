"""Tests for ingesting uploaded CSV rosters and generating documents from them."""

import csv
import io
import random

import pytest

from sheetmill.plans.uploads.loading import ingest_roster_files, validate_roster_files
from sheetmill.plans.uploads.printing import (
    csv_rosters_to_documents,
    rerun_reuploaded_rosters,
)
from sheetmill.sinks.tables import read_table
from tests.support import (
    add_rows,
    make_card_config_tables,
    list_files,
    collect_sorted_rows,
    get_field_values,
    make_upload,
)


def read_plainly(text: str) -> list[list[str]] | None:
    """Parse records with Python's CSV reader, returning None if a quote is left unclosed."""
    *records, last_record = csv.reader(io.StringIO(text + "\nEND", newline=""))
    return [record for record in records if record] if last_record == ["END"] else None


def test_parsed_records_match_python_csv_reader(spark, data_dir):
    rng = random.Random(8)
    tokens = ["x", "\xe9", "\\", ",", '"', '"', '""', "\n", "\r", "\r\n"]
    csv_texts = [
        "AttendeeName,Street,City\n" + "".join(rng.choices(tokens, k=rng.randrange(16)))
        for _ in range(1500)
    ]
    input_dir = add_rows(
        data_dir,
        roster_files=[
            make_upload(i, "a", "", content=text.encode())
            for i, text in enumerate(csv_texts)
        ],
    )
    expected_statuses, expected_candidates = [], []
    for file_id, records in enumerate(map(read_plainly, csv_texts)):
        if records is None or max(map(len, records)) > 3:
            expected_statuses.append(
                (file_id, "open_quote" if records is None else "surplus_values")
            )
            continue
        expected_statuses.append((file_id, "valid"))
        expected_candidates += [
            (file_id, i, *[*record, "", ""][:3])
            for i, record in enumerate(records[1:], 1)
        ]
    assert (
        sorted(
            collect_sorted_rows(
                validate_roster_files(spark, input_dir), "file_id", "status"
            )
        )
        == expected_statuses
    )
    actual_candidates = collect_sorted_rows(
        ingest_roster_files(spark, input_dir),
        "file_id",
        "candidate_no",
        "name_raw",
        "street",
        "city",
    )
    assert sorted(actual_candidates) == expected_candidates


def test_large_files_and_values_are_not_truncated(spark, data_dir):
    long_name = 'a"\n' * 100_000
    escaped_name = long_name.replace('"', '""')
    content = (
        f'AttendeeName,City\n"{escaped_name}",x\n' + " \t\n" * 50_000 + "b,y\n" * 50_000
    )
    input_dir = add_rows(
        data_dir, roster_files=[make_upload(1, "a", "", content=content.encode())]
    )
    candidates_df = ingest_roster_files(spark, input_dir)
    assert candidates_df.count() == 50_001
    assert candidates_df.filter("candidate_no = 1").first().name_raw == long_name


def test_directory_ingestion_uses_per_file_headers_and_is_idempotent(
    spark, tmp_path, out
):
    csv_dir = tmp_path / "week #3 100%"
    (csv_dir / "pool").mkdir(parents=True)
    (csv_dir / "a.csv").write_bytes(
        b"\xef\xbb\xbfAttendeeName,PostalCode\r\nAda,00123\r\nAda,00123\r\n"
    )
    (csv_dir / "pool/b.CSV").write_text("PostalCode,Province,AttendeeName\nN/A,,Bo\n")
    (csv_dir / "pool/cut off.csv").write_text('AttendeeName\n"Cy')
    (csv_dir / "pool/z\xe9ro; 1%.csv").touch()
    (csv_dir / "notes.txt").write_text("not a roster")

    def ingest() -> list[tuple]:
        candidates_df = ingest_roster_files(
            spark, str(tmp_path), out, csv_dir=str(csv_dir)
        )
        return collect_sorted_rows(
            candidates_df, "name_raw", "candidate_no", "postal", "prov"
        )

    expected = [("Ada", 1, "00123", "ON"), ("Ada", 2, "00123", "ON"), ("Bo", 1, "", "")]
    assert ingest() == expected
    (csv_dir / "c.csv").write_text("AttendeeName\nDi\n")
    assert ingest() == [*expected, ("Di", 1, "", "ON")]
    quarantined_files = collect_sorted_rows(
        read_table(spark, out / "quarantine"), "file_path", "reason"
    )
    assert quarantined_files == [
        ("pool/cut off.csv", "open_quote"),
        ("pool/z\xe9ro; 1%.csv", "empty"),
    ]


def test_ingests_hidden_files_and_names_with_glob_characters(spark, tmp_path):
    file_names = ["_2026/b.csv", "_march.csv", ".hidden.csv", "a[1]*.csv"]
    (tmp_path / "_2026").mkdir()
    for name in file_names:
        (tmp_path / name).write_text(f"AttendeeName\n{name}")
    candidates_df = ingest_roster_files(spark, str(tmp_path), csv_dir=str(tmp_path))
    assert collect_sorted_rows(candidates_df, "name_raw") == [
        (name,) for name in sorted(file_names)
    ]


def test_document_paths_are_escaped_to_prevent_path_traversal(spark, data_dir, out):
    uploads = [
        make_upload(1, "../../up.csv", "abc"),
        make_upload(2, "../../up.csv", "", hours=1, content=b"\xff"),
        make_upload(3, "..", "d"),
        make_upload(4, "unready.csv", "e", host_id=2),
        make_upload(5, "lost.csv", "f", form_id="lost"),
    ]
    csv_rosters_to_documents(
        spark,
        add_rows(data_dir, **make_card_config_tables(), roster_files=uploads),
        out,
    )
    assert list_files(out / "documents") == [
        "%2E.%2F..%2Fup.csv/card_1.pdf",
        "%2E.%2F..%2Fup.csv/card_2.pdf",
        "%2E./card_1.pdf",
    ]
    manifest_df = read_table(spark, out / "manifest")
    assert sorted(row.path for row in manifest_df.collect()) == list_files(
        out / "documents"
    )
    assert collect_sorted_rows(
        read_table(spark, out / "quarantine"), "file_id", "reason"
    ) == [(2, "bad_encoding")]
    assert collect_sorted_rows(
        read_table(spark, out / "skipped"), "file_id", "reason"
    ) == [
        (4, "host_incomplete"),
        (5, "missing_template"),
    ]


@pytest.mark.parametrize("arrival", [(0, 1), (1, 0)], ids=["in order", "older last"])
def test_reupload_processing_is_order_independent_and_idempotent(
    spark, data_dir, out, arrival
):
    versions = [make_upload(1, "a.csv", "abc"), make_upload(2, "a.csv", "x", hours=1)]
    input_dir = add_rows(data_dir, **make_card_config_tables())
    for version_index in arrival:
        add_rows(data_dir, roster_files=[versions[version_index]])
        manifest_df = rerun_reuploaded_rosters(spark, input_dir, out)
    expected = [("card_1.pdf", 2, 2, True), ("card_2.pdf", 1, 1, False)]
    assert (
        collect_sorted_rows(manifest_df, "file_name", "file_id", "n_runs", "is_current")
        == expected
    )
    assert [
        get_field_values(path)["Name 1"]
        for path in sorted(out.glob("documents/a.csv/*"))
    ] == ["x", "c"]

    files_before = list_files(out)
    assert collect_sorted_rows(
        rerun_reuploaded_rosters(spark, input_dir, out)
    ) == collect_sorted_rows(manifest_df)
    assert list_files(out) == files_before
