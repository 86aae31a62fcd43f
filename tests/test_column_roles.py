"""Tests for inferring the column roles of uploaded files from their values."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sheetmill.learning.classifier import HELD_OUT_FROM
from sheetmill.learning.columns import learn_column_roles, propose_header_names
from sheetmill.plans.uploads.loading import ingest_roster_files
from sheetmill.plans.uploads.printing import COMMON_HEADER_NAMES
from sheetmill.sinks.tables import read_table
from sheetmill.specification import with_common_ctes
from tests.support import (
    add_rows,
    hours_after_start,
    collect_sorted_rows,
    run_sql,
    make_upload,
)

POPULATED_COLUMNS_SQL = with_common_ctes("""SELECT DISTINCT file_id, no, header[no]
       FROM (SELECT *, unnest(record) AS value, generate_subscripts(record, 1) AS no
             FROM upload_records), constants
       WHERE trim(value, white_space) != '' AND NOT list_contains(markers, value)""")
# An export of fictional people with column headers that no job recognises.
FOREIGN_EXPORT = """AttendeeName,Courriel,Autre courriel,CP,Naissance,City,Ville
"Okafor, Ada",ada.okafor@example.org,,L3R 9W3,13/06/2007,Toronto,Toronto
"Ek, Bo",bo.ek7@example.com,bo@example.org,M4C 1B5,02/11/2009,Markham,Markham
"""


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("roles")


@pytest.fixture(scope="module")
def scored(spark, sample_dir, model_dir) -> list:
    return learn_column_roles(spark, sample_dir, model_dir).collect()


def test_scores_all_populated_columns_with_high_held_out_accuracy(
    spark, sample_dir, scored, model_dir
):
    expected = zip(*run_sql(sample_dir, POPULATED_COLUMNS_SQL).to_pydict().values())
    assert sorted(row[:3] for row in scored) == sorted(expected)
    is_correct = [row.predicted == row.label for row in scored if row.is_held_out]
    assert len(is_correct) >= 300 and sum(is_correct) >= 0.97 * len(is_correct)
    accuracy_df = (
        read_table(spark, model_dir / "accuracy")
        .groupBy()
        .sum("n_correct", "n_held_out")
    )
    assert collect_sorted_rows(accuracy_df) == [(sum(is_correct), len(is_correct))]

    proposed_mappings = [
        mapping
        for (mapping,) in collect_sorted_rows(
            read_table(spark, model_dir / "proposals"), "header_names"
        )
    ]
    n_correct = sum(
        len(mapping.items() & COMMON_HEADER_NAMES.items())
        for mapping in proposed_mappings
    )
    assert n_correct >= 0.95 * sum(map(len, proposed_mappings)) > 50


def test_held_out_headers_do_not_affect_predictions(
    spark, sample_dir, scored, data_dir
):
    uploads = pq.read_table(Path(sample_dir) / "roster_files.parquet").to_pylist()
    for row in uploads:
        if row["content"] and row["uploaded_at"].date() >= HELD_OUT_FROM:
            row["content"] = row["content"].replace(b"AttendeePhone", b"Street", 1)
    rescored = learn_column_roles(
        spark, add_rows(data_dir, roster_files=uploads)
    ).collect()
    assert sorted(rescored) != sorted(scored)
    assert sorted(row[:2] + row[5:] for row in rescored) == sorted(
        row[:2] + row[5:] for row in scored
    )


def test_saved_model_proposes_header_mappings_used_to_ingest_new_uploads(
    spark, scored, model_dir, data_dir, out
):
    data_dir.mkdir()
    (data_dir / "foreign.csv").write_text(FOREIGN_EXPORT)
    (data_dir / "empty.csv").touch()
    proposals_df = propose_header_names(
        spark, data_dir, out, model_dir=model_dir, csv_dir=data_dir
    )
    ((mapping,),) = collect_sorted_rows(proposals_df, "header_names")
    assert mapping.pop("E-mail") in ("Courriel", "Autre courriel")
    assert mapping == {"PostalCode": "CP", "DateOfBirth": "Naissance"}
    assert collect_sorted_rows(read_table(spark, out / "quarantine"), "file_path") == [
        ("empty.csv",)
    ]

    ingested_df = ingest_roster_files(spark, data_dir, csv_dir=data_dir, roles_dir=out)
    assert collect_sorted_rows(ingested_df, "postal", "dob_raw") == [
        ("L3R 9W3", "13/06/2007"),
        ("M4C 1B5", "02/11/2009"),
    ]


def test_empty_training_set_produces_null_predictions(spark, data_dir):
    held_out_upload = make_upload(
        1,
        "a.csv",
        "",
        content=b"City,City,Street,Odd\na,b, ,c",
        uploaded_at=hours_after_start(9000),
    )
    predictions_df = learn_column_roles(
        spark, add_rows(data_dir, roster_files=[held_out_upload])
    )
    assert collect_sorted_rows(predictions_df.drop("file_id", "header_name")) == [
        (1, "City", True, None, None),
        (2, None, False, None, None),
        (4, None, False, None, None),
    ]
