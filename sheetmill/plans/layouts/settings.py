"""Jobs that install, expand and validate form and host settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, count_if

from sheetmill.operators.layouts import (
    get_form_fields,
    build_layout_entries,
    count_unmapped_slots,
)
from sheetmill.operators.requests import get_all_requests
from sheetmill.sources.presets import build_form_tables
from sheetmill.sources.tables import SCHEMAS, Tables, table_path
from sheetmill.sources.templates import box_names, load_form_templates


def install_settings(
    spark: SparkSession, data_dir: str, *, hosts_csv: str
) -> DataFrame:
    """Initialize a data directory with the standard forms and host settings, and return the forms.

    ``hosts_csv`` needs a header row and the columns ``host_id``, ``host_key`` and ``host_value``.
    If a table already exists, the job fails without modifying it.
    """
    host_settings = spark.read.csv(
        hosts_csv,
        SCHEMAS["host_settings"],
        header=True,
        escape='"',
        enforceSchema=False,
    )
    for name, table in {
        **build_form_tables(spark),
        "host_settings": host_settings,
    }.items():
        table.coalesce(1).write.parquet(table_path(data_dir, name))
    return Tables(spark, data_dir).forms.select(
        "form_id", "template_id", "template_file"
    )


def expand_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each form's stems, slot affixes and overrides into its full table of field names."""
    entries = build_layout_entries(Tables(spark, data_dir))
    return entries.selectExpr("* EXCEPT (attr_no)", "attr_no IS NOT NULL AS is_live")


def resolve_host_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each host's settings to the fields of the forms it uses, flagging missing values."""
    tables = Tables(spark, data_dir)
    form_usage = (
        get_all_requests(tables)
        .groupBy("host_id", "form_id")
        .agg(count("*").alias("n_rosters"))
    )
    return (
        form_usage.join(tables.host_fields, "form_id")
        .join(tables.host_settings, ["host_id", "host_key"], "left")
        .selectExpr(
            "host_id",
            "form_id",
            "field_name",
            "host_key",
            "host_value AS value",
            "host_value IS NULL AS is_missing",
            "n_rosters",
        )
    )


def validate_forms(
    spark: SparkSession, data_dir: str, template_dir: str | None = None
) -> DataFrame:
    """Validate each form before a run to catch layouts that would drop or overwrite candidates.

    Counts assignable slots with no layout entry, fields with multiple sources, and fields missing
    from the template.
    """
    tables = Tables(spark, data_dir)
    field_summary = (
        get_form_fields(tables)
        .groupBy("form_id")
        .agg(
            collect_list("field_name").alias("names"),
            count_if(col("n_sources") > 1).alias("n_shared"),
        )
    )
    templates = load_form_templates(tables, template_dir).select(
        "form_id", "template_status", box_names().alias("box_names")
    )
    unknown_fields_sql = "array_except(coalesce(names, array()), box_names)"
    return (
        count_unmapped_slots(tables)
        .join(field_summary, "form_id", "left")
        .join(templates, "form_id")
        .selectExpr(
            "form_id",
            "n_unserved_slots",
            "bigint(coalesce(array_size(names), 0)) AS n_fields",
            "coalesce(n_shared, 0) AS n_shared_fields",
            "template_status",
            f"if(template_status = 'readable', bigint(size({unknown_fields_sql})), NULL) AS n_unknown_fields",
            "n_unserved_slots = 0 AND template_status = 'readable' AS is_usable",
        )
    )
