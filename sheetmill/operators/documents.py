"""Render documents from field maps and read field values back from rendered documents."""

from functools import cache, partial

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    lit,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sheetmill import storage
from sheetmill.execution import (
    broadcast_if_small,
    collect_if_small,
    salted_join,
    materialize,
    repartition_if_small,
)
from sheetmill.functions.paths import path_segment, build_relative_path
from sheetmill.operators.placement import SHEET_KEY
from sheetmill.rendering.batches import (
    RENDERED_SCHEMA,
    TEMPLATE_COLUMNS,
    render_batches,
)
from sheetmill.rendering.files import COMPRESSION_SUFFIXES
from sheetmill.sources.folders import fetch_files

# Manifest columns describing each sheet and its rendered document.
MANIFEST_COLUMNS = (
    "form_id",
    "roster_id",
    "sheet_no",
    "sheet_kind",
    "file_name",
    "first_candidate_no",
    "n_candidates",
    "roster_total",
    "status",
    "error",
    "n_pages",
    "n_filled",
    "n_chars",
    "need_appearances",
    "n_hidden_layers",
)


@cache
def document_path(*folders: str, compression: str = "none") -> Column:
    """Build a sheet's output path: one folder per column in ``folders``, then the file name.

    If a form's file pattern omits the sheet number, each sheet gets its own subfolder so that the
    files do not overwrite each other.
    """
    sheet_folder = expr("if(contains(file_pattern, '{n}'), NULL, string(sheet_no))")
    file_name = path_segment(
        concat("file_name", lit(COMPRESSION_SUFFIXES[compression]))
    )
    return concat_ws("/", build_relative_path(*folders), sheet_folder, file_name)


def template_columns() -> dict[str, Column]:
    """Return the columns that the renderer needs from a decoded template."""
    return {
        "template_content": expr("if(n_pages > 0, content, NULL)"),
        "template_nodes": to_json(struct("nodes.field_name", "nodes.page_no")),
    }


def render_sheets(
    sheets: DataFrame,
    templates_of_forms: DataFrame,
    folder: str | None = None,
    compression: str = "none",
) -> DataFrame:
    """Render each sheet's document and add its ``status`` and metrics.

    If ``folder`` is given, each document is written to the sheet's ``path`` under it when the
    result is evaluated. Otherwise its bytes are returned in ``content``. The status is ``written``,
    ``missing_template``, ``corrupt_template`` or ``failed``; the metrics are null unless written.

    Templates are broadcast once to each Python worker, unless they are too large to broadcast.
    """
    templates = templates_of_forms.withColumns(template_columns()).drop(
        "nodes", "content"
    )
    if template_rows := collect_if_small(
        templates.select("form_id", *TEMPLATE_COLUMNS)
    ):
        by_form = sheets.sparkSession.sparkContext.broadcast(
            {row[0]: row[1:] for row in template_rows}
        )
        jobs = sheets.join(
            broadcast_if_small(templates.drop(*TEMPLATE_COLUMNS)), "form_id"
        )
        rendered_df = render_documents(jobs, folder, by_form, compression)
    else:
        jobs = salted_join(sheets, templates, "form_id", SHEET_KEY)
        rendered_df = render_documents(jobs, folder, compression=compression)
    status_sql = """CASE WHEN template_status != 'readable' THEN template_status || '_template'
                     WHEN error IS NULL THEN 'written' ELSE 'failed' END"""
    metrics = {
        "n_pages": "n_pages - int(is_continuation)",
        "need_appearances": "need_appearances",
        "n_hidden_layers": "if(keep_layers, n_hidden_layers, 0)",
    }
    return rendered_df.withColumn("status", expr(status_sql)).withColumns(
        {
            name: expr(f"if(status = 'written', {value}, NULL)")
            for name, value in metrics.items()
        }
    )


def render_documents(
    jobs: DataFrame,
    folder: str | None = None,
    by_form: Broadcast | None = None,
    compression: str = "none",
) -> DataFrame:
    """Render one document per row of ``jobs``.

    Rows need the render options and ``fields``, plus ``template_columns`` unless ``by_form`` is set.
    """
    uri = folder and storage.to_uri(jobs.sparkSession, folder)
    schema = StructType(
        [*jobs.drop(*TEMPLATE_COLUMNS).schema, *from_arrow_schema(RENDERED_SCHEMA)]
    )
    render = partial(
        render_batches, folder_uri=uri, by_form=by_form, compression=compression
    )
    return jobs.mapInArrow(render, schema)


def fetch_documents(
    manifest: DataFrame, folder: str, unpack: bool = False
) -> DataFrame:
    """Add the ``content`` of each row's ``path``, read on executors without a directory listing."""
    uri = storage.to_uri(manifest.sparkSession, folder)
    with_folder_df = manifest.withColumn("folder", lit(uri))
    return fetch_files(with_folder_df, "path", unpack=unpack).drop("folder")


def fetch_filled_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """Run ``fetch_documents`` across all cores for rows that have a ``field_names`` column.

    The names dominate the row size, and the caller's action sends Python thousands of rows per
    batch. A layout has only a few distinct lists, so they are dropped before the fetch and joined
    back by hash.
    """
    hashed_df = manifest.withColumn(
        "names_digest", sha2(to_json(struct("field_names")), 256)
    )
    name_lists = materialize(hashed_df.select("names_digest", "field_names").distinct())
    documents = fetch_documents(
        repartition_if_small(hashed_df.drop("field_names"), "path"), folder
    )
    return salted_join(documents, name_lists, "names_digest", ["path"]).drop(
        "names_digest"
    )


def parse_document_nodes() -> Column:
    """Parse JSON ``content`` into an array of ``page`` and ``value``, indexed by node number."""
    schema = "nodes array<struct<page: int, value: string>>"
    return from_json(col("content").cast("string"), schema)["nodes"]
