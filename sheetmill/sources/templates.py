"""Read blank templates and decode their fields.

A template is described by a JSON object with ``pages``, ``hidden_layers`` and ``nodes``. Each node
has a ``name`` and the index of its ``parent``. Its full name is the dot-separated path from its
root. A node with a full name is a box if it is placed on a page, and a group otherwise.
"""

import warnings
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    from_json,
    inline_outer,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_replace,
    struct,
    try_validate_utf8,
    when,
    xxhash64,
)

from sheetmill.execution import (
    with_columns_no_inline,
    join_skewed,
    materialize,
    repartition_if_small,
)
from sheetmill.functions.trees import build_node_paths, classify_nodes
from sheetmill.sources.folders import list_files, read_files
from sheetmill.sources.tables import Tables

_DESCRIPTION_SCHEMA = """struct<pages: int, hidden_layers: array<string>, nodes: array<struct<
    name: string, parent: bigint, page: int, type: string, rect: array<bigint>, max_len: int,
    tip: string, value: string>>, end_mark: bigint>"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_MAX_PUSHDOWN_IDS = 1000


def list_templates(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in a folder and assign each a unique ``template_id``.

    A file named ``<number>.<extension>`` uses that number. On a collision, such as ``7.json`` and
    ``7.json.bak``, ``.json`` files take precedence, with ties broken by name length and then name.
    The other files reference the selected one in ``clash_with``. They, and all unnumbered files,
    get negative ids hashed from their paths.
    """
    parsed_id = regexp_extract("file_path", r"^([0-9]+)\.[^/]*$", 1).try_cast("bigint")
    fallback_id = xxhash64("file_path").bitwiseOR(-(2**63))
    files = list_files(spark, folder).withColumn(
        "claim", coalesce(parsed_id, fallback_id)
    )
    is_non_json = ~lower("file_path").endswith(".json")
    owner = min_by("file_path", struct(is_non_json, length("file_path"), "file_path"))
    is_owner = col("file_path") == col("owner")
    return materialize(
        join_skewed(
            files, files.groupBy("claim").agg(owner.alias("owner")), ["claim"]
        ).select(
            when(is_owner, col("claim")).otherwise(fallback_id).alias("template_id"),
            *files.drop("claim").columns,
            when(~is_owner, col("owner")).alias("clash_with"),
        )
    )


def read_template_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under ``folder`` as a templates table, warning if their ids collide.

    Files in the same subfolder are revisions of one series, ordered by modification time.
    """
    files = list_templates(spark, folder)
    if conflict := files.filter("clash_with IS NOT NULL").first():
        warnings.warn(
            f"{conflict.file_path} has the number of {conflict.clash_with}, which keeps it"
        )
    return read_files(files).select(
        "template_id",
        regexp_replace("file_path", "/[^/]*$", "").alias("series"),
        col("modified_at").alias("published_at"),
        "content",
        "file_path",
    )


def read_templates(tables: Tables, folder: str | None) -> DataFrame:
    """Read templates from ``folder`` if given, otherwise from the ``templates`` table."""
    return (
        tables.templates
        if folder is None
        else read_template_folder(tables.spark, folder)
    )


def decode_templates(templates: DataFrame, full_names: bool = True) -> DataFrame:
    """Add ``is_readable``, ``n_pages``, ``n_hidden_layers`` and ``nodes`` to rows with ``content``.

    A corrupt template gets null counts and no nodes. Each node gains its ``node_no``, ``state``
    and ``field_name``, and boxes also get a ``page_no``. Each template is a single row, so no
    shuffle is needed. The total size of full names is quadratic in tree depth; if
    ``full_names`` is false, ``field_name`` is the node's unqualified name.
    """
    text = try_validate_utf8(col("content").cast("string"))
    # from_json tolerates truncated input and trailing content. To detect both, require a sentinel
    # directly after the object. The input cannot forge it because it is the input's own hash.
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, format_string(',{"end_mark":%d}]', sentinel))
    parsed = from_json(wrapped, f"array<{_DESCRIPTION_SCHEMA}>", _STRICT_JSON_OPTIONS)
    decoded = with_columns_no_inline(
        templates, parsed=parsed, mark=sentinel
    ).selectExpr(
        "* EXCEPT (parsed, mark)",
        """coalesce(get(parsed, 1).end_mark = mark AND get(parsed, 0).pages > 0, false)
           AS is_readable""",
        "if(is_readable, get(parsed, 0).pages, NULL) AS n_pages",
        """if(is_readable, coalesce(array_size(get(parsed, 0).hidden_layers), 0), NULL)
           AS n_hidden_layers""",
        "coalesce(if(is_readable, get(parsed, 0).nodes, NULL), array()) AS stored",
    )
    states, nodes = _traverse_stored_nodes(full_names)
    return decoded.select("*", states).select(expr("* EXCEPT (stored, states)"), nodes)


def decode_all_templates(templates: DataFrame, full_names: bool = True) -> DataFrame:
    """Decode an entire templates table, repartitioning small inputs to use every core."""
    return decode_templates(repartition_if_small(templates, "template_id"), full_names)


def box_nodes() -> Column:
    """Filter a decoded template's ``nodes`` to its boxes."""
    return expr("filter(nodes, node -> node.page_no IS NOT NULL)")


def box_names() -> Column:
    """Return the distinct full names of a decoded template's boxes."""
    return array_distinct(box_nodes()["field_name"])


def load_form_templates(tables: Tables, folder: str | None = None) -> DataFrame:
    """Load each form's decoded template with a ``template_status``: readable, corrupt or missing.

    Templates are read from ``folder`` if given. The few that forms reference are decoded once and
    materialized, so that their size can be measured before they are broadcast.
    """
    templates = read_templates(tables, folder)
    resolved_forms = resolve_template_ids(tables.forms, templates)
    ids = [form.template_id for form in resolved_forms.take(_MAX_PUSHDOWN_IDS + 1)]
    if len(ids) <= _MAX_PUSHDOWN_IDS:
        templates = templates.filter(col("template_id").isin(ids))
    found_templates = templates.withColumn("is_found", lit(True)).hint("merge")
    return materialize(
        decode_templates(
            resolved_forms.join(found_templates, "template_id", "left")
        ).selectExpr(
            "form_id",
            """CASE WHEN is_readable THEN 'readable' WHEN is_found THEN 'corrupt' ELSE 'missing' END
               AS template_status""",
            "n_pages",
            "n_hidden_layers",
            "nodes",
            "content",
        )
    )


def resolve_template_ids(forms: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each form's ``template_id``, preferring the id of its ``template_file`` if found."""
    if "file_path" not in templates.columns:
        return forms.select("form_id", "template_id")
    files = templates.selectExpr("file_path AS template_file", "template_id AS file_id")
    joined = forms.join(files, "template_file", "left")
    return joined.selectExpr("form_id", "coalesce(file_id, template_id) AS template_id")


def explode_form_nodes(form_templates: DataFrame) -> DataFrame:
    """Return one row per form and rooted template node. Boxes have a non-null ``page_no``."""
    nodes = form_templates.select("form_id", inline_outer("nodes"))
    return nodes.filter("state = 'rooted'").select(
        "form_id", "node_no", "field_name", "page_no", "max_len"
    )


def explode_form_boxes(form_templates: DataFrame) -> DataFrame:
    """Return one row per form and template box."""
    return explode_form_nodes(form_templates).filter("page_no IS NOT NULL")


@cache
def _traverse_stored_nodes(full_names: bool) -> tuple[Column, Column]:
    """Build the ``states`` column from ``stored``, and the ``nodes`` column from both."""
    stored, states = col("stored"), col("states")
    names = stored["name"]
    if full_names:
        names = build_node_paths(
            stored["parent"], states, names, partial(concat_ws, ".")
        )
    page_numbers = """zip_with(stored.page, states, (page, state) ->
        if(state = 'rooted' AND page >= 1 AND page <= n_pages, page, NULL))"""
    nodes = arrays_zip(
        expr("transform(states, (state, no) -> no)").alias("node_no"),
        states.alias("state"),
        names.alias("field_name"),
        expr(page_numbers).alias("page_no"),
        *(
            stored[key].alias(key)
            for key in ("parent", "type", "rect", "max_len", "tip", "value")
        ),
    )
    return classify_nodes(stored["parent"]).alias("states"), nodes.alias("nodes")
