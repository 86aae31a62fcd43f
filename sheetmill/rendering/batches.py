"""Render and write documents one Arrow batch at a time."""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark import Broadcast

from sheetmill.rendering.files import Folder, compressed
from sheetmill.rendering.json_form import JsonForm, RenderOptions

# The input columns that ``render_batches`` consumes, and the output columns that replace them.
TEMPLATE_COLUMNS = ["template_content", "template_nodes"]
RENDERED_SCHEMA = pa.schema(
    {
        "content": pa.binary(),
        "n_filled": pa.int64(),
        "n_chars": pa.int64(),
        "error": pa.string(),
    }
)
_OPTION_COLUMNS = ("is_continuation", "need_appearances", "keep_layers")
_MAX_CACHED_TEMPLATES = 64
_DOCUMENTS_PER_SLICE = 64
_OUTPUT_BATCH_BYTES = 1 << 20


def render_batches(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str | None,
    by_form: Broadcast | None,
    compression: str = "none",
) -> Iterator[pa.RecordBatch]:
    """Render each sheet that has a template.

    If ``folder_uri`` is set, each document is written to its ``path`` under that folder instead of
    being returned in ``content``. ``TEMPLATE_COLUMNS`` come from the ``by_form`` broadcast if
    given, and otherwise from the row itself. Rendering failures are recorded in ``error``. Write
    failures fail the task so that Spark retries it.
    """
    folder = folder_uri and Folder(folder_uri)

    @lru_cache(_MAX_CACHED_TEMPLATES)
    def parse_template(content: bytes, nodes: str, options: RenderOptions):
        first_page = 2 if options.drop_front_page else 1
        names, pages = json.loads(nodes).values()
        box_names = {
            node_no: names[node_no]
            for node_no, page in enumerate(pages)
            if page and page >= first_page
        }
        return JsonForm(content, box_names, options), list(box_names.values())

    def render(
        template: tuple[bytes | None, str], options: RenderOptions, values: dict
    ) -> dict:
        content, nodes = template
        if content is None:
            return {}
        try:
            form, box_names = parse_template(content, nodes, options)
            document = compressed(form.fill(values), compression)
        except Exception as error:
            return {"error": repr(error)}
        filled_values = [values[name] for name in box_names if name in values]
        return {
            "content": document,
            "n_filled": len(filled_values),
            "n_chars": sum(map(len, filled_values)),
        }

    for batch in _slice_batches(batches):
        if by_form:
            templates = map(by_form.value.get, _to_list(batch["form_id"]))
        else:
            templates = zip(*(_to_list(batch[name]) for name in TEMPLATE_COLUMNS))
            batch = batch.drop_columns(TEMPLATE_COLUMNS)
        options = map(
            RenderOptions, *(_to_list(batch[name]) for name in _OPTION_COLUMNS)
        )
        for results in _batch_by_size(
            map(render, templates, options, iter_field_dicts(batch["fields"]))
        ):
            sheets, batch = batch[: len(results)], batch[len(results) :]
            if folder:
                for path, result in zip(_to_list(sheets["path"]), results):
                    if "content" in result:
                        folder.write(path, result.pop("content"))
            yield concat_columns(
                sheets, pa.RecordBatch.from_pylist(results, RENDERED_SCHEMA)
            )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into small slices so that memory is reused instead of newly mapped."""
    for batch in batches:
        for start in range(0, batch.num_rows, _DOCUMENTS_PER_SLICE):
            yield batch.slice(start, _DOCUMENTS_PER_SLICE)


def _batch_by_size(results: Iterator[dict]) -> Iterator[list[dict]]:
    """Batch results by byte size, since each document is as large as its entire template."""
    buffer, n_bytes = [], 0
    for result in results:
        buffer.append(result)
        n_bytes += len(result.get("content", b""))
        if n_bytes >= _OUTPUT_BATCH_BYTES:
            yield buffer
            buffer, n_bytes = [], 0
    if buffer:
        yield buffer


def iter_field_dicts(fields: pa.ListArray) -> Iterator[dict[str, str]]:
    entries = zip(*(_to_list(column) for column in fields.flatten().flatten()))
    return (dict(islice(entries, size)) for size in _to_list(fields.value_lengths()))


def _to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list via NumPy.

    This is several times faster than ``to_pylist``, which builds an Arrow scalar for each value.
    """
    return column.to_numpy(zero_copy_only=False).tolist()


def concat_columns(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        left.columns + right.columns, left.column_names + right.column_names
    )
