"""Render documents in the templates' native JSON format."""

import json
from collections.abc import Mapping
from json.encoder import encode_basestring
from typing import NamedTuple

dump_json = json.JSONEncoder(separators=(",", ":")).encode


class RenderOptions(NamedTuple):
    """Options that control how a document differs from its template, aside from field values."""

    drop_front_page: bool
    need_appearances: bool
    keep_layers: bool


def build_document_description(content: bytes, options: RenderOptions) -> dict:
    """Parse a template and apply the render options, without filling in any values.

    A box on a dropped page is reduced to its name and parent instead of being removed. This
    preserves all node indexes and the fully qualified names of the box's children.
    """
    document = json.loads(content)
    document["nodes"] = [node or {} for node in document.get("nodes") or []]
    document["need_appearances"] = options.need_appearances
    document["hidden_layers"] = (
        options.keep_layers and document.get("hidden_layers")
    ) or []
    if options.drop_front_page:
        document["pages"] -= 1
        document["nodes"] = [_drop_front_page(node) for node in document["nodes"]]
    return document


class JsonForm:
    """A blank document cached as JSON fragments, so filling only serializes the new values."""

    def __init__(
        self, content: bytes, box_names: Mapping[int, str], options: RenderOptions
    ) -> None:
        document = build_document_description(content, options)
        nodes = document.pop("nodes")
        self._head = dump_json(document)[:-1] + ',"nodes":['
        self._nodes = [dump_json(node) for node in nodes]
        self._boxes = [
            (node_index, name, _serialize_node_prefix(nodes[node_index]))
            for node_index, name in box_names.items()
        ]

    def fill(self, values: Mapping[str, str]) -> bytes:
        nodes = self._nodes.copy()
        for node_index, name, prefix in self._boxes:
            if name in values:
                nodes[node_index] = f"{prefix}{encode_basestring(values[name])}}}"
        return f"{self._head}{','.join(nodes)}]}}".encode()


def _drop_front_page(node: dict) -> dict:
    page = node.get("page")
    if page == 1:
        return {"name": node.get("name"), "parent": node.get("parent")}
    return node | {"page": page - 1} if isinstance(page, int) else node


def _serialize_node_prefix(node: dict) -> str:
    unfilled = {key: value for key, value in node.items() if key != "value"}
    return dump_json(unfilled)[:-1] + ',"value":'
