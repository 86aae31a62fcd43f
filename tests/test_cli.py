"""End-to-end CLI tests, from an empty data directory to filled sheets."""

import pytest

from sheetmill import cli
from sheetmill.jobs import JOBS
from sheetmill.sinks.tables import read_table
from sheetmill.sources.presets import STANDARD_FORMS
from tests.support import (
    make_field,
    list_files,
    collect_sorted_rows,
    get_field_values,
    make_template,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_job(job: str, **options) -> int:
        return cli.main(
            [
                job,
                *(
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in options.items()
                ),
            ]
        )

    return run_job


def test_fills_leadership_sheets_from_csv_files(run, spark, tmp_path, data_dir, out):
    hosts_csv = tmp_path / "hosts.csv"
    settings = [f"1,{key},Example" for key in STANDARD_FORMS[-1].host_fields]
    hosts_csv.write_text("\n".join(["host_id,host_key,host_value", *settings]))
    roster_dir = tmp_path / "rosters"
    template_dir = tmp_path / "blanks"
    roster_dir.mkdir()
    template_dir.mkdir()
    (roster_dir / "spring.csv").write_text("\n".join(["AttendeeName", *"abcdefghij"]))
    (roster_dir / "broken.csv").write_text("AttendeeName\na,b")
    nodes = [
        make_field("1.1"),
        make_field("4.0", page=2),
        make_field("4.1", page=2),
        make_field("Total Enrolled", page=2),
    ]
    (template_dir / "8.json").write_bytes(make_template(8, nodes, pages=2)["content"])

    assert run("install_settings", data_dir=data_dir, hosts_csv=hosts_csv) == 0
    options = {"csv_dir": roster_dir, "host_id": 1, "template_dir": template_dir}
    assert run("fill_leadership", data_dir=data_dir, output_dir=out, **options) == 0

    document_dir = out / "documents/leadership/spring.csv"
    assert list_files(document_dir) == [
        "Leadership_1_Master.pdf",
        "Leadership_2_Continuation.pdf",
    ]
    assert [get_field_values(path) for path in sorted(document_dir.iterdir())] == [
        {"1.1": "a", "4.0": "4", "4.1": "d", "Total Enrolled": "10"},
        {"4.0": "10", "4.1": "j", "Total Enrolled": "10"},
    ]
    assert collect_sorted_rows(read_table(spark, out / "quarantine"), "file_path") == [
        ("broken.csv",)
    ]


def test_csv_input_requires_host_id(run, awkward_dir, tmp_path, out, capsys):
    assert (
        run("fill_airway", data_dir=awkward_dir, output_dir=out, csv_dir=tmp_path) == 1
    )
    assert "host_id" in capsys.readouterr().err


def test_report_is_written_under_job_name(run, spark, awkward_dir, out, capsys):
    assert (
        run("slice_rosters", data_dir=awkward_dir, output_dir=out, start=1, stop=2) == 0
    )
    assert set(
        collect_sorted_rows(read_table(spark, out / "slice_rosters"), "candidate_no")
    ) == {(2,)}
    assert capsys.readouterr().out.startswith(f"{out}/slice_rosters: ")


@pytest.mark.parametrize(
    "job", ["fill_airway", "csv_rosters_to_documents", "stream_render_progress"]
)
def test_missing_input_exits_with_error(run, data_dir, out, capsys, job):
    assert run(job, data_dir=data_dir, output_dir=out) == 1
    assert "missing input" in capsys.readouterr().err
    assert not out.exists()


def test_help_lists_every_job():
    assert all(name in cli.build_parser().format_help() for name in JOBS)


def test_parses_list_and_mapping_options():
    options = cli.build_parser().parse_args(
        [
            "fill_airway",
            "--data-dir=in",
            "--output-dir=out",
            "--date-spellings",
            "d/M/yy",
            "d/M/y HH:mm",
            "--header-names",
            '{"E-mail": "Email"}',
        ]
    )
    assert options.date_spellings == ["d/M/yy", "d/M/y HH:mm"]
    assert options.header_names == {"E-mail": "Email"}
