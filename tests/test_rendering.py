"""Test executor-side code: filling JSON templates and writing files."""

import json

import pytest
from sheetmill.rendering.files import Folder
from sheetmill.rendering.json_form import JsonForm, RenderOptions
from tests.support import make_field, make_template


def test_continuation_drops_front_page_and_preserves_field_names():
    nodes = [
        make_field("Name"),
        make_field("0", page=2, parent=0),
        make_field("Note", page=3, value="keep"),
    ]
    content = make_template(1, nodes, pages=3, layers=["French"])["content"]
    options = RenderOptions(
        drop_front_page=True, need_appearances=False, keep_layers=False
    )
    template = JsonForm(content, {1: "Name.0", 2: "Note"}, options)
    assert json.loads(template.fill({"Name": "lost", "Name.0": 'a"\\\n'})) == {
        "pages": 2,
        "hidden_layers": [],
        "need_appearances": False,
        "nodes": [
            {"name": "Name", "parent": None},
            make_field("0", page=1, parent=0, value='a"\\\n'),
            make_field("Note", page=2, value="keep"),
        ],
    }
    assert "value" not in json.loads(template.fill({}))["nodes"][1]


def test_interrupted_write_leaves_existing_file_intact(tmp_path, monkeypatch):
    folder = Folder(tmp_path.as_uri())
    folder.write("1/sheet.pdf", b"first")
    original_put = Folder._put

    def put_partial_then_fail(self, path, content):
        original_put(self, path, content[:3])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "_put", put_partial_then_fail)
        folder.write("1/sheet.pdf", b"second")
    assert folder.read("1/sheet.pdf") == b"first"
    folder.write("1/sheet.pdf", b"second")
    assert folder.read("1/sheet.pdf") == b"second"
