"""Builders for small input tables. All people, addresses and hosts in the tests are fictional."""

import json
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sheetmill.sources.tables import SCHEMAS
from sheetmill.specification import load_job_sql

START = datetime(2025, 3, 8, 23, 30, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "affixes": pa.list_(pa.struct({"prefix": pa.string(), "suffix": pa.string()})),
}


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def add_rows(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table. Omitted columns are null."""
    for table_name, rows in tables.items():
        ddl = SCHEMAS[table_name].replace(
            "array<struct<prefix: string, suffix: string>>", "affixes"
        )
        schema = pa.schema(
            {c: _ARROW_TYPES[dtype] for c, dtype in map(str.split, ddl.split(","))}
        )
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / ".arriving")
        (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def make_form(
    form_id: str, template_id: int, first: int, n_slots: int | None = None, **overrides
) -> dict:
    n_slots = first if n_slots is None else n_slots
    return {
        "form_id": form_id,
        "template_id": template_id,
        "first_capacity": first,
        "next_capacity": first,
        "next_first_slot": 1,
        "file_pattern": form_id + "_{n}.pdf",
        "drop_front_page": False,
        "need_appearances": False,
        "keep_layers": False,
        "slots": [{"prefix": "", "suffix": str(slot + 1)} for slot in range(n_slots)],
    } | overrides


def stems(form_id: str, first_slot: int = 1, **stems_by_attr: str) -> list[dict]:
    return [
        {
            "form_id": form_id,
            "attr": attr,
            "stem": stem,
            "first_slot": first_slot,
            "seq": seq,
        }
        for seq, (attr, stem) in enumerate(stems_by_attr.items(), 1)
    ]


def make_field(
    name: str, page: int = 1, parent: int | None = None, **overrides
) -> dict:
    node = {
        "name": name,
        "parent": parent,
        "page": page,
        "type": "text",
        "rect": [10, 10, 90, 14],
    }
    return node | overrides


def make_template(
    template_id: int, nodes: list[dict], pages: int = 1, layers=(), **overrides
) -> dict:
    content = json.dumps(
        {"pages": pages, "hidden_layers": list(layers), "nodes": nodes}
    ).encode()
    row = {
        "template_id": template_id,
        "series": f"s{template_id}",
        "published_at": START,
    }
    return row | {"content": content} | overrides


def make_roster(roster_id: int, *form_ids: str | None, **overrides) -> dict:
    row = {"roster_id": roster_id, "host_id": 1, "form_ids": list(form_ids)}
    return row | {"header_names": ["AttendeeName"], "exported_at": START} | overrides


def make_roster_rows(
    roster_id: int, names_by_line: dict[int, str], **overrides
) -> list[dict]:
    return [
        {
            "roster_id": roster_id,
            "line_no": line_no,
            "attendee_name": name,
            "loaded_at": START,
        }
        | overrides
        for line_no, name in names_by_line.items()
    ]


def make_upload(
    file_id: int, path: str, names: str, hours: float = 0, **overrides
) -> dict:
    """Build an upload row for the card form with one candidate per character of ``names``."""
    content = "\n".join(["AttendeeName", *names]).encode()
    row = {"file_id": file_id, "host_id": 1, "file_path": path, "form_id": "card"}
    return (
        row | {"uploaded_at": hours_after_start(hours), "content": content} | overrides
    )


def make_log_entry(
    log_id: int, roster_id: int, sheet_no: int, status: str, hours: float, **overrides
) -> dict:
    row = {
        "log_id": log_id,
        "roster_id": roster_id,
        "form_id": "card",
        "sheet_no": sheet_no,
    }
    return row | {"status": status, "logged_at": hours_after_start(hours)} | overrides


def make_card_config_tables() -> dict[str, list[dict]]:
    """Build config tables for a two-slot form and two forms with a missing or corrupt template.

    Only host 1 has the required settings.
    """
    template_fields = [
        make_field("Name 1"),
        make_field("Name 2", value="unused"),
        make_field("Host"),
        make_field("Note", value="keep"),
    ]
    return {
        "forms": [
            make_form("card", 1, 2, need_appearances=True, keep_layers=True),
            make_form("lost", 2, 2),
            make_form("torn", 3, 2),
        ],
        "form_stems": [
            row
            for form_id in ("card", "lost", "torn")
            for row in stems(form_id, name="Name ")
        ],
        "field_overrides": [],
        "host_fields": [{"form_id": "card", "field_name": "Host", "host_key": "name"}],
        "host_settings": [
            {"host_id": 1, "host_key": "name", "host_value": "Town of Example"}
        ],
        "templates": [
            make_template(1, template_fields, layers=["French"]),
            make_template(3, [], content=b'{"pag'),
        ],
    }


@contextmanager
def settings_changed(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def list_files(directory: Path) -> list[str]:
    return sorted(
        str(path.relative_to(directory))
        for path in directory.rglob("*")
        if path.is_file()
    )


def get_field_values(document: Path | bytes) -> dict[str, str | None]:
    """Return the field values of a JSON document, keyed by unqualified field name."""
    content = document.read_bytes() if isinstance(document, Path) else document
    return {
        node["name"]: node.get("value")
        for node in json.loads(content)["nodes"]
        if "page" in node
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    db = duckdb.connect()
    db.sql("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        db.sql(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return pa.table(db.sql(sql))


def assert_matches_sql(result: pa.Table, job, data_dir: str) -> None:
    expected = run_sql(data_dir, load_job_sql(job))
    assert expected.num_rows, "the data gives this job nothing to do"
    db = duckdb.connect()
    db.register("result", result)
    db.register("expected", expected)
    schema_query = "SELECT column_name, column_type FROM (DESCRIBE {})"
    assert (
        db.sql(schema_query.format("result")).fetchall()
        == db.sql(schema_query.format("expected")).fetchall()
    )
    assert db.sql("FROM result EXCEPT ALL FROM expected").fetchall() == []
    assert db.sql("FROM expected EXCEPT ALL FROM result").fetchall() == []
