"""Build and validate requests, each of which pairs a roster with a form to generate.

A request is ready when its host has a value for every setting that the form prints.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    collect_set,
    explode_outer,
    expr,
    map_from_entries,
    sort_array,
    struct,
)

from sheetmill.execution import broadcast_if_small
from sheetmill.sources.tables import FormSettings, Tables


def has_province() -> Column:
    """Return whether a roster's export has a province column that forms can read."""
    return expr(
        "coalesce(array_contains(header_names, 'Province'), false) AS has_province"
    )


def get_requested_forms(rosters: DataFrame) -> DataFrame:
    """Return one row per roster and distinct requested ``form_id``, or a null id if it has none."""
    form_id = explode_outer(array_distinct(array_compact("form_ids"))).alias("form_id")
    return rosters.select(
        "roster_id", "host_id", "exported_at", has_province(), form_id
    )


def join_form_settings(df: DataFrame, forms: DataFrame) -> DataFrame:
    """Join each row to its form's settings, dropping rows with an unknown ``form_id``."""
    return df.join(broadcast_if_small(forms.drop("slots", "template_file")), "form_id")


def get_all_requests(tables: Tables) -> DataFrame:
    """Return all requests for the listed rosters, ready or not, with their form settings."""
    return join_form_settings(get_requested_forms(tables.rosters), tables.forms)


def get_ready_requests(tables: Tables) -> DataFrame:
    return filter_ready_requests(get_all_requests(tables), tables)


def filter_ready_requests(requests: DataFrame, settings: FormSettings) -> DataFrame:
    checked_df = with_missing_keys(requests, settings)
    return checked_df.filter("size(missing_keys) = 0").drop("missing_keys")


def filter_readable_templates(
    requests: DataFrame, templates_of_forms: DataFrame
) -> DataFrame:
    """Keep the requests whose form has a readable template, and add its ``template_pages``."""
    readable_templates = templates_of_forms.filter("template_status = 'readable'")
    page_counts = readable_templates.selectExpr("form_id", "n_pages AS template_pages")
    return requests.join(broadcast_if_small(page_counts), "form_id")


def build_host_value_maps(host_settings: DataFrame) -> DataFrame:
    """Return one row per host, with its non-null settings in the ``host_values`` map."""
    entries = collect_set(struct("host_key", "host_value"))
    by_host = host_settings.filter("host_value IS NOT NULL").groupBy("host_id")
    return by_host.agg(map_from_entries(entries).alias("host_values"))


def with_missing_keys(requests: DataFrame, settings: FormSettings) -> DataFrame:
    """Add ``missing_keys``: the settings that the form requires but the host has not supplied."""
    required_keys = settings.host_fields.groupBy("form_id").agg(
        collect_set("host_key").alias("needed")
    )
    missing_sql = "array_except(coalesce(needed, array()), coalesce(map_keys(host_values), array()))"
    return (
        requests.join(broadcast_if_small(required_keys), "form_id", "left")
        .join(
            broadcast_if_small(build_host_value_maps(settings.host_settings)),
            "host_id",
            "left",
        )
        .withColumn("missing_keys", expr(missing_sql))
        .drop("needed", "host_values")
    )


def with_skip_reason(
    requests: DataFrame,
    settings: FormSettings,
    templates_of_forms: DataFrame | None = None,
) -> DataFrame:
    """Add ``obstacle``: the first reason a requested form cannot be generated, or null.

    The reasons, in order, are ``no_form``, ``unknown_form`` and ``host_incomplete``, followed by
    ``missing_template`` and ``corrupt_template`` if ``templates_of_forms`` is given.
    ``missing_keys`` lists the settings that an incomplete host still has to supply.
    """
    if templates_of_forms is None:
        known_forms = settings.forms.selectExpr(
            "form_id", "'readable' AS template_status"
        )
    else:
        known_forms = templates_of_forms.select("form_id", "template_status")
    skip_reason_sql = """CASE
        WHEN form_id IS NULL THEN 'no_form'
        WHEN template_status IS NULL THEN 'unknown_form'
        WHEN size(missing_keys) > 0 THEN 'host_incomplete'
        WHEN template_status != 'readable' THEN template_status || '_template' END"""
    checked_df = with_missing_keys(requests, settings).join(
        broadcast_if_small(known_forms), "form_id", "left"
    )
    return checked_df.withColumns(
        {
            "obstacle": expr(skip_reason_sql),
            "missing_keys": array_join(sort_array("missing_keys"), ","),
        }
    ).drop("template_status")


def build_skip_report(checked_df: DataFrame, *id_cols: str) -> DataFrame:
    """Report the skipped rows (those with a non-null ``obstacle``), identified by ``id_cols``."""
    return checked_df.filter("obstacle IS NOT NULL").selectExpr(
        *id_cols, "form_id", "host_id", "obstacle AS reason", "missing_keys"
    )
