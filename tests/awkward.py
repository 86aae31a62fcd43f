"""Small tables in which everything that may go wrong does. All content is made up for the tests."""

import csv
import io
import random
from pathlib import Path

from sheetmill.operators.numbering import BLOCK_LINES
from sheetmill.sources.uploads import HEADER_NAMES
from tests.support import (
    add_rows,
    hours_after_start,
    make_field,
    make_form,
    make_log_entry,
    make_roster,
    stems,
    make_template,
    make_upload,
)

_MISSING_VALUES = [None, "", " ", "N/A", "N/A ", "none", "\N{NO-BREAK SPACE}\t"]
CELL_VALUES = {
    "attendee_name": [
        "Okafor, Ada",
        " ada  OKAFOR ",
        "Ada Okafr",
        "Adda Okafo",
        "Okafor,\tAda, Jr",
        ",",
        "Okafor,",
        "Zo\N{LATIN SMALL LETTER E WITH DIAERESIS} Li",
        "Zoe\N{COMBINING DIAERESIS} Li",
        "Zoe Li \N{WATER WAVE}",
        'Bo "B" Ek',
        "Bo\nEk",
        "Bo\\Ek",
        "Cy",
        "W" * 300,
    ],
    "date_of_birth": [
        *["2/1/2008", "02-01-2008", " 2008-1-2 ", "2 JAN 2008", "January 2, 2008"] * 2,
        "06/13/2007",
        "6-14-2007",
        "7/25/2007",
        "13/06/2007",
        "5/5/2005",
        "13.6.2007",
        "6.13.2007",
        "29/02/2007",
        "1/1/0000",
        "1/2/0001",
        "10/10/1582",
        "13/06/07",
        "1/2/2008 10:30",
        "3 Sept 2008",
    ],
    "street": ["1 Elm St", ", 2 Oak Rd ,", "3 Long Winding Country Lane\r\nUnit 4"],
    "city": ["Ajax", "Example"],
    "postal_code": ["A1A 1A1", "a1a-1a1", "a1a1a1", "00123", "--"],
    "email": [
        "ada@example.org",
        " ADA@example.org",
        "bo@example.org",
        "cy@example.org",
        "see parent",
    ],
    "attendee_phone": ["555-0100", "(555) 0100", "555 0101", "555-0102 x3", "12345"],
    "province": ["QC", "ON"],
    "state_provicne": ["ON", " ontario ", "QC", "on?"],
    "calendar_name": ["First Aid", " First Aid ", "first aid", "Bronze"],
    "service_row_number": ["1", "02", " 3 ", "4", "5", "3.0", "1234567890"],
}
FORM_IDS = (
    "sfa",
    "efa",
    "airway",
    "bronze_medallion",
    "bronze_star",
    "bronze_cross",
    "bronze_cross_draft",
    "national_lifeguard",
    "leadership",
    "mute",
)


def write(folder: Path) -> str:
    rng = random.Random(7)
    return add_rows(
        folder,
        **_build_config_tables(),
        **_generate_roster_tables(rng),
        roster_files=[*_generate_uploads(rng), *_build_misparsed_uploads()],
        **_generate_template_tables(rng),
    )


def _generate_cells(rng: random.Random) -> dict:
    return {
        column: rng.choice(_MISSING_VALUES if rng.random() < 0.2 else values)
        for column, values in CELL_VALUES.items()
    }


def _build_config_tables() -> dict:
    continuation_options = {
        "drop_front_page": True,
        "file_pattern": "{kind}/{n} of {n}.pdf",
        "keep_layers": True,
    }
    overrides = {
        ("sfa", 2, "name"): ["Host", "Host", "N1"],
        ("sfa", 3, "street"): [],
        ("sfa", 9, "name"): ["never"],
        ("bronze_cross_draft", 3, "street"): ["S1", "S2", "Group", "Nowhere"],
        ("leadership", 2, "name_raw"): ["Total", "N3"],
        ("leadership", 4, "dob"): ["N1", "Venue"],
    }
    host_fields = {
        "sfa": {"Host": "name"},
        "bronze_cross": {"Host": "name", "Venue": "facility"},
        "leadership": {"Host": "name", "Venue": "name", "Total": "facility"},
        "efa": {"Host": "name"},
        "retired": {"Host": "area"},
    }
    host_settings = {
        (1, "name"): "Town",
        (1, "facility"): "",
        (2, "name"): "Club",
        (2, "facility"): None,
    }
    return {
        "forms": [
            make_form("sfa", 1, 3),
            make_form("efa", 2, 4, n_slots=2, total_field="Total"),
            make_form(
                "airway",
                3,
                1,
                n_slots=5,
                next_capacity=3,
                next_first_slot=4,
                **continuation_options,
            ),
            make_form("bronze_medallion", 404, 2),
            make_form("bronze_star", 4, 2),
            make_form("bronze_cross", 1, 4, total_field="Total"),
            make_form("bronze_cross_draft", 1, 3, file_pattern="same.pdf"),
            make_form("national_lifeguard", 1, 2, need_appearances=True),
            make_form(
                "leadership",
                1,
                4,
                next_capacity=2,
                next_first_slot=3,
                total_field="Total",
                **continuation_options,
            ),
            make_form("mute", 1, 2, n_slots=0),
        ],
        "form_stems": [
            *stems("sfa", name="N", street="S", apt="A", yyyy="Y"),
            *stems("sfa", dd="Tie"),
            *stems("sfa", mm="Tie"),
            *stems("efa", name="N", phone="P"),
            *stems("airway", name="N", yy="Y"),
            *stems("bronze_medallion", email="E"),
            *stems("bronze_star", city="C", postal="Z"),
            *stems("bronze_cross", name="N", street="S"),
            *stems("bronze_cross_draft", name="N", street="S"),
            *stems("national_lifeguard", last="N", first="Group.F"),
            *stems("national_lifeguard", first_slot=2, prov="S"),
            *stems("leadership", name_raw="N", address="S", dob="Y"),
            *stems("leadership", first_slot=3, number="Group.F"),
            *stems("retired", name="N"),
        ],
        "field_overrides": [
            {"form_id": form_id, "slot": slot, "attr": attr, "targets": targets}
            for (form_id, slot, attr), targets in overrides.items()
        ],
        "host_fields": [
            {"form_id": form_id, "field_name": name, "host_key": key}
            for form_id, fields in host_fields.items()
            for name, key in fields.items()
        ],
        "host_settings": [
            {"host_id": host_id, "host_key": key, "host_value": value}
            for (host_id, key), value in host_settings.items()
        ],
    }


def _generate_roster_tables(rng: random.Random) -> dict:
    headers = ["Province", "province", "E-mail", "Email", "City", "City", None, "Notes"]
    rosters = [
        make_roster(0, *FORM_IDS),
        make_roster(-5, "sfa"),
        make_roster(-6, form_ids=None),
        make_roster(-7, None),
    ]
    rosters += [
        make_roster(
            roster_id,
            *rng.choices([*FORM_IDS, "SFA", "retired", None], k=rng.randrange(6)),
            host_id=rng.choice([1, 1, 2, 3]),
            header_names=rng.sample(headers, rng.randrange(len(headers))),
            exported_at=hours_after_start(rng.choice([0, 0, 553])),
        )
        for roster_id in range(1, 40)
    ]
    # Roster 0 spans many block boundaries. Lines with roster ID 40 or above have no parent roster.
    boundary_lines = [
        block * BLOCK_LINES + offset
        for block in (-1, 0, 1, 2, 9, 2**40)
        for offset in range(-9, 9)
    ]
    line_numbers = {0: rng.sample(boundary_lines, 80)} | {
        roster_id: rng.sample(range(40), rng.randrange(13))
        for roster_id in range(1, 44)
    }
    rows = [
        {
            "roster_id": roster_id,
            "line_no": line_no,
            "loaded_at": hours_after_start(rng.choice([1] * 9 + [24, 24.5, 900])),
        }
        | _generate_cells(rng)
        for roster_id, numbers in line_numbers.items()
        for line_no in numbers
    ]
    log_entries = [
        make_log_entry(
            log_id,
            rng.choice([0, 0, -5, *range(12)]),
            rng.choice([0, 1, 1, 2, 3, 50]),
            rng.choice(["written", "written", "Written", "failed"]),
            rng.choice([-1, 0, 0.5, 24, 24.01, 1000]),
            form_id=rng.choice([*FORM_IDS, "retired"]),
        )
        for log_id in range(600)
    ]
    return {
        "rosters": rosters,
        "roster_rows": _add_duplicates(rows, rng),
        "render_log": _add_duplicates(log_entries, rng),
    }


def _add_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def _generate_uploads(rng: random.Random) -> list[dict]:
    column_by_header = dict(
        zip(
            HEADER_NAMES.values(),
            (
                "attendee_name",
                "date_of_birth",
                "street",
                "city",
                "province",
                "postal_code",
                "email",
                "attendee_phone",
            ),
        )
    )
    people = [_generate_cells(rng) for _ in range(5)]
    # Deliberately malformed or unusual files.
    edge_case_files = [
        None,
        b"",
        b" \t\r\n",
        b"\xef\xbb\xbf",
        b"City\n\xff",
        b'City\n"open',
        b"City\na,b",
        b"City",
        b'\xef\xbb\xbf"a,b",City\n\xef\xbb\xbf,x',
        b"City\n\xed\xa0\x80",
        b'\n\n"AttendeeName",City,City\r"a"b"c,x"y,z\r,\r  \r""\r"N/A"',
    ]

    def generate_csv() -> bytes:
        header = rng.sample(list(column_by_header), rng.choice([6, 8, 8]))
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        )
        records = (
            rng.choices(people, k=rng.randrange(9)) if rng.random() < 0.6 else people
        )
        writer.writerows(
            [
                header,
                *(
                    [person[column_by_header[name]] for name in header]
                    for person in records
                ),
            ]
        )
        return buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig"]))

    paths = [
        "../up.csv",
        "/abs/a.csv",
        "",
        "..",
        "a b#1%.csv",
        "a+b#1%.csv",
        "_x",
        "y" * 400,
        *"pqrstuvw",
    ]
    return [
        {
            "file_id": file_id,
            "host_id": rng.choice([1, 1, 1, 2, 3]),
            "file_path": rng.choice(paths),
            "form_id": rng.choice(
                [*FORM_IDS, *["leadership", "bronze_cross_draft"] * 3, None, "SFA"]
            ),
            "uploaded_at": hours_after_start(rng.randrange(4)),
            "content": content,
        }
        for file_id, content in enumerate(
            edge_case_files * 2 + [generate_csv() for _ in range(90)]
        )
    ]


def _build_misparsed_uploads() -> list[dict]:
    content = b"""State/Provicne, City,postal code,PostalCode,DateOfBirth
QC,Ajax,unused,A1A 1A1,29/2/00
,N/A,,,29/2/01
ON,,,,31/12/1999 23:59
,,,,1/1/2000 0:00
,Example,,,1/1/30"""
    forms = enumerate(("leadership", "national_lifeguard"), 900)
    return [
        make_upload(file_id, form_id, "", form_id=form_id, content=content)
        for file_id, form_id in forms
    ]


def _generate_template_tables(rng: random.Random) -> dict:
    main_nodes = [
        {"name": "Group", "parent": None},
        *(
            make_field(
                f"{stem}{slot}",
                page=(slot + 1) // 2,
                max_len=8,
                rect=[left, 20 * slot, 50, 14],
            )
            for left, stem in ((10, "N"), (90, "S"), (50, "Y"))
            for slot in range(1, 5)
        ),
        *(make_field(f"F{slot}", page=3, parent=0) for slot in range(1, 4)),
        make_field("N1", page=2, max_len=0),
        make_field("Host", max_len=3),
        make_field("Total", page=3, value="0"),
        make_field("ven ue"),
        make_field("Tick", type="check", value="/Off", parent=1),
    ]

    def generate_random_hierarchy() -> list[dict]:
        parents = [None] * 5 + [-1, 99, 2**40, *range(12)]
        nodes = [
            make_field(rng.choice(["a", "b", "", "N1"]), rng.choice([1, 2, 10]))
            for _ in range(12)
        ]
        nodes[::4] = [{"name": "g"}] * 3
        return [node | {"parent": rng.choice(parents)} for node in nodes]

    deeply_nested_nodes = [
        make_field("d", parent=i + 1 if i < 69 else None) for i in range(70)
    ]
    # Deliberately corrupt content.
    corrupt_contents = [
        b'{"pages":2,"nodes":[{"name":"a',
        None,
        None,
        b"",
        b"\xff\xfe",
        b'{"pages":0}',
        b'{"pages":"2"}',
        b'{"pages":1.5}',
        b'{"pages":true}',
        b'[{"pages":1}]',
        b'{"pages":1} x',
        b"{'pages':1}",
        b"null",
        b'{"pages":1,"hidden_layers":["\xff"]}',
        b'{"pages":1}}',
        b'{"pages":-1}',
        b'{"pages":1,}',
        b'{"pages":1,"nodes":[]},"x":{}',
        b'{"pages":1},{"end_mark":1}]',
        b'{"pages":1}{"pages":1}',
    ]
    templates = [
        make_template(1, main_nodes, pages=3, layers=["French", "Notes"]),
        make_template(2, []),
        make_template(3, [make_field("N1"), make_field("N4")]),
        *(
            make_template(4 + i, [], content=content, series="t0")
            for i, content in enumerate(corrupt_contents)
        ),
        make_template(50, deeply_nested_nodes),
        make_template(51, deeply_nested_nodes),
        *(
            make_template(
                100 + i,
                generate_random_hierarchy(),
                10,
                series=f"t{i % 3}",
                published_at=hours_after_start(rng.randrange(3)),
            )
            for i in range(15)
        ),
    ]
    labels = {
        (1, 0): ("name", 1),
        (1, 1): ("name", 1),
        (1, 2): ("name", 1),
        (1, 5): ("street", None),
        (1, 16): ("other", None),
        (1, 999): ("name", 1),
        (4, 0): ("dd", 1),
        (404, 0): ("dd", 1),
    }
    field_labels = [
        {"template_id": template_id, "node_no": node_no, "label": label, "slot": slot}
        for (template_id, node_no), (label, slot) in labels.items()
    ]
    host_labels = [{"template_id": 404, "node_no": 1, "host_key": "name"}]
    return {
        "templates": templates,
        "field_labels": field_labels,
        "host_labels": host_labels,
    }
