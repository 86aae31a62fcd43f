"""Jobs that catalog and audit a collection of blank templates.

Each job reads the ``templates`` table, or the files in ``template_dir`` if it is given. A corrupt
template never fails a job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    format_string,
    get,
    inline,
    inline_outer,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from sheetmill.execution import (
    with_columns_no_inline,
    join_skewed,
    materialize,
    exclude_matching_keys,
    small_arrow_batches,
    repartition_if_small,
)
from sheetmill.functions.trees import build_node_paths, count_subtree_nodes
from sheetmill.operators.documents import (
    fetch_documents,
    render_documents,
    template_columns,
)
from sheetmill.operators.versions import (
    assign_comparison_roles,
    pair_consecutive_versions,
)
from sheetmill.sinks.tables import Output
from sheetmill.sources.tables import Tables
from sheetmill.sources.templates import (
    box_names,
    box_nodes,
    decode_all_templates,
    decode_templates,
    list_templates,
    read_templates,
)


def catalog_template_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    template_dir: str | None = None,
) -> DataFrame:
    """List the fully qualified name of every box and group in each template, for writing layouts.

    Overwrites the ``catalog`` and ``corrupt_templates`` tables.
    """
    raw_templates = read_templates(Tables(spark, data_dir), template_dir)
    templates = decode_all_templates(raw_templates)
    rooted_nodes = templates.select("template_id", inline_outer("nodes")).filter(
        "state = 'rooted'"
    )
    catalog = rooted_nodes.selectExpr(
        "template_id",
        "node_no",
        "field_name",
        "if(page_no IS NULL, 'group', type) AS kind",
        "page_no",
        "if(page_no IS NULL, NULL, max_len) AS max_len",
    )
    output = Output(spark, output_dir)
    output.publish(catalog=catalog)
    # To get the corruption reason, decode again only the few templates with no catalog rows.
    catalog = output.read("catalog")
    uncataloged = decode_templates(
        exclude_matching_keys(raw_templates, catalog, "template_id")
    )
    output.publish(
        corrupt_templates=_filter_corrupt_templates(
            uncataloged.withColumn("reason", _corruption_reason())
        )
    )
    return catalog


def template_inventory(
    spark: SparkSession, data_dir: str, template_dir: str | None = None
) -> DataFrame:
    """Report each template's status, size, page count, first identical copy and form count."""
    tables = Tables(spark, data_dir)
    templates = read_templates(tables, template_dir)
    digest = sha2("content", 256)
    first_copies = templates.groupBy(digest.alias("sha256")).agg(
        F.min("template_id").alias("first_id")
    )
    usage_counts = tables.forms.groupBy("template_id").agg(count("*").alias("n_uses"))
    template_stats = decode_all_templates(templates).withColumns(
        {"n_bytes": length("content"), "sha256": digest, "n_found": size(box_nodes())}
    )
    return (
        join_skewed(template_stats, first_copies, ["sha256"], "left")
        .join(usage_counts, "template_id", "left")
        .selectExpr(
            "template_id",
            "bigint(n_bytes) AS n_bytes",
            "sha256",
            "coalesce(first_id, template_id) AS first_copy_id",
            """CASE WHEN NOT is_readable THEN 'corrupt' WHEN n_found = 0 THEN 'no_fields'
               ELSE 'fillable' END AS status""",
            "n_pages",
            "if(is_readable, bigint(n_found), NULL) AS n_boxes",
            "n_hidden_layers",
            "coalesce(n_uses, 0) AS n_forms",
        )
    )


def template_id_clashes(
    spark: SparkSession, data_dir: str, *, template_dir: str
) -> DataFrame:
    """List the files whose template ID collides with another's, and the ID assigned instead."""
    files = list_templates(spark, template_dir).filter("clash_with IS NOT NULL")
    return files.select("file_path", "clash_with", "template_id")


def audit_field_trees(
    spark: SparkSession, data_dir: str, template_dir: str | None = None
) -> DataFrame:
    """List every node of every field tree, to find orphaned fields and grouping-only names.

    A node is ``rooted``, ``dangling`` (its parent chain is broken) or ``cyclic``. Rooted nodes
    also report their root, their depth, and the number of boxes in their subtree.
    """

    def make_path(root_no: Column, depth: Column) -> Column:
        return struct(root_no.alias("root_no"), depth.alias("depth"))

    def concat_paths(prefix: Column, suffix: Column) -> Column:
        return make_path(prefix["root_no"], prefix["depth"] + 1 + suffix["depth"])

    parents = col("nodes.parent")
    states = col("nodes.state")
    initial_paths = transform(
        "nodes.node_no", lambda node_no: make_path(node_no, lit(0))
    )
    is_box = transform("nodes.page_no", isnotnull)
    annotated_nodes = arrays_zip(
        col("nodes").alias("node"),
        build_node_paths(parents, states, initial_paths, concat_paths).alias("path"),
        count_subtree_nodes(parents, states, is_box).alias("n_boxes"),
    )
    raw_templates = read_templates(Tables(spark, data_dir), template_dir)
    nodes = decode_all_templates(raw_templates, full_names=False).select(
        "template_id", inline(annotated_nodes)
    )
    return nodes.select(
        "template_id", "node.node_no", "node.state", "path.*", "n_boxes"
    )


def generate_proof_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    template_dir: str | None = None,
) -> DataFrame:
    """Render a proof of every template, filling each box with its name to show where fields are.

    Writes ``proofs/<template id>.json``, and overwrites the ``manifest`` and ``corrupt_templates``
    tables. Returns each page's labels in reading order, as read back from the files.
    """
    output = Output(spark, output_dir)
    proofs_dir = output.path("proofs")
    templates = _load_decoded_templates(spark, data_dir, template_dir)
    label_fields = transform(
        box_names(), lambda name: struct(name.alias("field_name"), name.alias("value"))
    )
    proofs = templates.select(
        "template_id",
        "series",
        _corruption_reason().alias("reason"),
        when(col("is_readable"), format_string("%d.json", "template_id")).alias("path"),
        label_fields.alias("fields"),
        lit(False).alias("is_continuation"),
        lit(True).alias("need_appearances"),
        lit(False).alias("keep_layers"),
        *(column.alias(name) for name, column in template_columns().items()),
    )
    manifest_cols = ["template_id", "series", "reason", "path", "n_filled", "error"]
    with small_arrow_batches(spark):
        output.publish(
            manifest=render_documents(proofs, proofs_dir).select(manifest_cols)
        )
    manifest = output.read("manifest")
    output.publish(corrupt_templates=_filter_corrupt_templates(manifest))
    written_proofs = repartition_if_small(
        manifest.filter("n_filled IS NOT NULL"), "template_id"
    )
    return _group_labels_by_page(
        decode_templates(fetch_documents(written_proofs, proofs_dir))
    )


def template_revision_diff(
    spark: SparkSession, data_dir: str, template_dir: str | None = None
) -> DataFrame:
    """List the fields that each template revision adds, removes or moves to other pages.

    These changes silently break a layout.
    """
    templates = _load_decoded_templates(spark, data_dir, template_dir).filter(
        "is_readable"
    )
    field_pages = arrays_zip(
        *(box_nodes()[attr].alias(attr) for attr in ("field_name", "page_no"))
    )
    revisions = materialize(
        templates.select(
            "template_id", "series", "published_at", field_pages.alias("places")
        )
    )
    revision_pairs = pair_consecutive_versions(
        revisions, "series", "published_at", "template_id"
    )
    # Force a shuffle hash join: revisions compress so well that Spark would broadcast all fields.
    comparison_rows = (
        repartition_if_small(revisions, "template_id")
        .join(
            assign_comparison_roles(revision_pairs, "template_id").hint("shuffle_hash"),
            "template_id",
        )
        .selectExpr("inline(roles)", "places")
        .selectExpr(
            "later_id AS template_id", "previous_id", "is_later", "inline(places)"
        )
    )
    page_list_sql = (
        "array_join(sort_array(collect_set(page_no) FILTER (WHERE {})), ',')"
    )
    fields = comparison_rows.groupBy("template_id", "field_name", "previous_id").agg(
        expr(page_list_sql.format("NOT is_later")).alias("old_pages"),
        expr(page_list_sql.format("is_later")).alias("new_pages"),
    )
    return fields.filter("old_pages != new_pages").selectExpr(
        "template_id",
        "field_name",
        "previous_id",
        """CASE WHEN old_pages = '' THEN 'added' WHEN new_pages = '' THEN 'removed'
           ELSE 'moved' END AS change""",
        "old_pages",
        "new_pages",
    )


def _load_decoded_templates(
    spark: SparkSession, data_dir: str, template_dir: str | None
) -> DataFrame:
    return decode_all_templates(read_templates(Tables(spark, data_dir), template_dir))


def _corruption_reason() -> Column:
    """Return the reason a decoded template is corrupt, or null if it is readable."""
    return expr(
        """CASE WHEN is_readable THEN NULL WHEN coalesce(length(content), 0) = 0 THEN 'empty'
                WHEN NOT is_valid_utf8(string(content)) THEN 'bad_encoding'
                ELSE 'not_a_template' END"""
    )


def _filter_corrupt_templates(templates: DataFrame) -> DataFrame:
    return templates.filter("reason IS NOT NULL").select(
        "template_id", "series", "reason"
    )


def _group_labels_by_page(proofs: DataFrame) -> DataFrame:
    boxes_in_reading_order = sort_array(
        transform(
            box_nodes(),
            lambda box: struct(
                get(box["rect"], 1).alias("top"),
                get(box["rect"], 0).alias("left"),
                box["node_no"].alias("node_no"),
                box["page_no"].alias("page_no"),
                box["value"].alias("value"),
            ),
        )
    )
    pages = with_columns_no_inline(proofs, boxes=boxes_in_reading_order).selectExpr(
        "template_id",
        """inline(transform(sequence(1, n_pages), page -> named_struct(
            'page_no', page, 'labels', filter(boxes, box -> box.page_no = page).value)))""",
    )
    return pages.selectExpr(
        "template_id", "page_no", "bigint(size(labels)) AS n_boxes", "labels"
    )
