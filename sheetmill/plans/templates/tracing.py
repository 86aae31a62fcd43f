"""Template test prints using a synthetic numbered roster that makes mismapped fields obvious."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from sheetmill.execution import (
    broadcast_if_small,
    distribute,
    materialize,
    small_arrow_batches,
    repartition_if_small,
)
from sheetmill.operators.candidates import DEFAULT_PROVINCE
from sheetmill.operators.documents import (
    document_path,
    fetch_documents,
    render_documents,
    template_columns,
)
from sheetmill.operators.fields import field_maps
from sheetmill.operators.layouts import get_form_fields
from sheetmill.operators.placement import assign_slots
from sheetmill.plans.templates.matching import compute_name_overlaps
from sheetmill.sinks.tables import Output
from sheetmill.sources.tables import FormSettings
from sheetmill.sources.templates import (
    box_names,
    box_nodes,
    decode_all_templates,
    decode_templates,
    read_template_folder,
    resolve_template_ids,
)

N_CANDIDATES = 20


def generate_tracer_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    template_dir: str,
) -> DataFrame:
    """Test-print a folder of templates with a synthetic roster before printing real classes.

    Candidate k has the value k in every name and contact column and is born on day k. Each host
    setting uses its key as its value. A template is rendered for every form that references it or
    has more than half of its fields in that template.

    Writes ``documents/<template>/<form>/<file name>`` and overwrites the ``manifest`` and
    ``unprinted`` tables. The latter lists templates that are missing, corrupt or match no form.
    Returns the value of every box, read back from the written files.
    """
    templates = read_template_folder(spark, template_dir)
    return render_tracer_sheets(
        templates, FormSettings(spark, data_dir), Output(spark, output_dir)
    )


def render_tracer_sheets(
    templates: DataFrame, settings: FormSettings, output: Output
) -> DataFrame:
    """Like ``generate_tracer_sheets``, but for templates loaded by ``read_template_folder``."""
    documents_dir = output.path("documents")
    blanks = materialize(
        decode_all_templates(templates).select(
            "template_id",
            col("file_path").alias("template_file"),
            "is_readable",
            box_names().alias("names"),
            *(column.alias(name) for name, column in template_columns().items()),
        )
    )
    configured_pairs = resolve_template_ids(settings.forms, templates)
    matched_pairs = compute_name_overlaps(blanks, get_form_fields(settings)).filter(
        "n_shared * 2 > n_fields"
    )
    template_form_pairs = materialize(
        configured_pairs.union(
            matched_pairs.select(configured_pairs.columns)
        ).distinct()
    )

    form_templates = distribute(blanks.filter("is_readable"), "template_id").join(
        template_form_pairs, "template_id"
    )
    field_maps = broadcast_if_small(_build_tracer_field_maps(settings))
    sheets = form_templates.drop("template_id", "names").join(field_maps, "form_id")
    sheets_with_path = sheets.withColumn(
        "path", document_path("template_file", "form_id")
    )
    key_columns = ["template_file", "form_id", "sheet_no"]
    with small_arrow_batches(output.spark):
        output.publish(
            manifest=render_documents(sheets_with_path, documents_dir).select(
                *key_columns, "path", "n_filled", "error"
            ),
            unprinted=_find_unprinted_templates(blanks, template_form_pairs),
        )
    written = repartition_if_small(
        output.read("manifest").filter("error IS NULL"), "path"
    )
    documents = decode_templates(fetch_documents(written, documents_dir))
    boxes = documents.select(*key_columns, inline(box_nodes()))
    return boxes.select(*key_columns, "node_no", "page_no", "field_name", "value")


def _build_tracer_field_maps(settings: FormSettings) -> DataFrame:
    """Build the field maps for every form's sheets from the synthetic roster."""
    host_settings = settings.host_fields.selectExpr(
        "0L AS host_id", "host_key", "host_key AS host_value"
    )
    numbered_rows = settings.forms.selectExpr(
        "*", f"explode(sequence(1, {N_CANDIDATES})) AS k"
    )
    text_columns = ("name_raw", "street", "city", "postal", "email", "phone")
    candidates = numbered_rows.selectExpr(
        "*",
        "0L AS roster_id",
        "0L AS host_id",
        "bigint(k) AS candidate_no",
        f"{N_CANDIDATES}L AS roster_total",
        *(f"string(k) AS {column}" for column in text_columns),
        f"'{DEFAULT_PROVINCE}' AS prov",
        "string(make_date(1970 + k, 1 + k % 12, k)) AS born",
    )
    return materialize(
        field_maps(
            assign_slots(candidates), settings.replace(host_settings=host_settings)
        )
    )


def _find_unprinted_templates(
    blanks: DataFrame, template_form_pairs: DataFrame
) -> DataFrame:
    reason_expr = """CASE WHEN is_readable IS NULL THEN 'missing' WHEN NOT is_readable THEN 'corrupt'
                     WHEN form_id IS NULL THEN 'no_form' END AS reason"""
    template_files = blanks.select("template_id", "template_file", "is_readable")
    joined = template_files.join(template_form_pairs, "template_id", "full")
    return joined.selectExpr("template_file", "form_id", reason_expr).filter(
        "reason IS NOT NULL"
    )
