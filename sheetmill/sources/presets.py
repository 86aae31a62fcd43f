"""The standard lifesaving and first aid forms, as rows for the four form tables.

Field names match the templates exactly, including case, whitespace and misspellings.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sheetmill.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Form:
    """A form definition. Sheets after the first start at slot ``continues_at``, or 1 if unset."""

    form_id: str
    template_id: int
    file_pattern: str
    slots: list[tuple[str, str]]
    stems: dict[str, str]
    host_fields: dict[str, list[str]] = field(default_factory=dict)
    overrides: dict[tuple[int, str], list[str]] = field(default_factory=dict)
    first_slots: dict[str, int] = field(default_factory=dict)
    continues_at: int | None = None
    total_field: str | None = None
    has_viewer_fixes: bool = False


def _suffix_numbered_slots(n_slots: int) -> list[tuple[str, str]]:
    return [("", str(slot)) for slot in range(1, n_slots + 1)]


def _prefix_numbered_slots(n_slots: int) -> list[tuple[str, str]]:
    return [(str(slot), "") for slot in range(1, n_slots + 1)]


def _nested_slots(root: str, n_slots: int) -> list[tuple[str, str]]:
    """Build slots with the suffixes a form editor gives copied rows: .0, .1.0, .1.1.0, .1.1.1."""
    suffixes = [root + ".1" * depth + ".0" for depth in range(n_slots - 1)]
    return [("", suffix) for suffix in (*suffixes, root + ".1" * (n_slots - 1))]


_BRONZE_STEMS = {
    "name": "Name",
    "street": "Address",
    "city": "City",
    "postal": "Postal",
    "email": "Email",
    "phone": "Phone",
    "dd": "DOBD",
    "mm": "DOBM",
    "yy": "DOBY",
}
_BRONZE_HOST_FIELDS = {
    "name": ["Text19"],
    "area": ["Text20", "Text30"],
    "phone": ["Text21", "Text31"],
    "street": ["Text22"],
    "city": ["Text23"],
    "prov": ["Text24"],
    "postal": ["Text25"],
    "facility": ["Text29"],
}
# The back page reuses the front page's field names (the last one twice), prefixed by slot number.
_CROSS_FRONT_SLOTS = _nested_slots("1", 6)
_CROSS_SLOTS = _CROSS_FRONT_SLOTS + [
    (str(slot), suffix)
    for slot, (_, suffix) in enumerate([*_CROSS_FRONT_SLOTS, _CROSS_FRONT_SLOTS[-1]], 7)
]

# Published file names of the blank templates, keyed by template id.
TEMPLATE_FILES = {
    1: "95on_sfa_test_sheet-20231121-fillable.pdf",
    2: "95efa_on2014.pdf",
    3: "95airwaymanagement2022-fillable.pdf",
    4: "95tsbronzemedallion2020_fillable.pdf",
    5: "95tsbronzestar2020_fillable.pdf",
    6: "95tsbronzecross2020_fillable.pdf",
    7: "95nlpool 2022_tsfillable 20250819 x.pdf",
    8: "leadershipmastersheet_on_20250219_fillable.pdf",
}

STANDARD_FORMS = (
    Form(
        "sfa",
        template_id=1,
        file_pattern="SFA_Test_Sheet_{n}.pdf",
        slots=_suffix_numbered_slots(10),
        stems={
            "name": "NAME ",
            "street": "Address ",
            "apt": "Apt# ",
            "city": "City ",
            "postal": "Postal Code ",
            "email": "Email ",
            "phone": "Phone ",
            "dd": "Day ",
            "mm": "Month ",
            "yyyy": "Year ",
        },
        host_fields={
            "name": ["Host Name"],
            "phone_joined": ["Host Phone", "Facility Phone"],
            "street": ["Host Address"],
            "city": ["Host City"],
            "prov": ["Host Province"],
            "postal": ["Host Postal Code"],
            "facility": ["Facility Name"],
        },
    ),
    Form(
        "efa",
        template_id=2,
        file_pattern="EFA_Test_Sheet_{n}.pdf",
        slots=_suffix_numbered_slots(10),
        stems={
            "name": "Name ",
            "street": "Address ",
            "apt": "apt ",
            "city": "City ",
            "postal": "Postal ",
            "email": "Email ",
            "phone": "Phone ",
            "dd": "Day ",
            "mm": "Month ",
            "yyyy": "Year ",
        },
        overrides={(10, "name"): ["10"]},
        host_fields={
            "name": ["Host Name"],
            "area": ["Host Area Code", "Facility Area Code"],
            "phone_dashed": ["Host Number", "Facility Number"],
            "phone_no_ext": ["Host Phone", "Facility Phone", "Telephone", "Phone"],
            "street": ["Host Address"],
            "city": ["Host City"],
            "prov": ["Host Province"],
            "postal": ["Host Postal Code"],
            "facility": ["Facility Name"],
        },
    ),
    Form(
        "airway",
        template_id=3,
        file_pattern="Airway_Mgmt_Test_Sheet_{n}.pdf",
        slots=_suffix_numbered_slots(10),
        stems={
            "name": "Name ",
            "street": "address ",
            "apt": "apt# ",
            "city": "city ",
            "postal": "postal code ",
            "email": "email ",
            "phone": "phone ",
            "dd": "day ",
            "mm": "month ",
            "yy": "year ",
        },
        overrides={(5, "postal"): ["postal code5"]},
        host_fields={
            "name": ["Host Name", "Host Name Reverse"],
            "area": [
                "Host Area Code",
                "Facility Area Code",
                "Host Area Code Reverse",
                "Facility Area Code Reverse",
            ],
            "phone": [
                "Host Telephone #",
                "Facility Telephone #",
                "Host Telephone # Reverse",
                "Facility Telephone # Reverse",
            ],
            "street": ["Host Address"],
            "city": ["Host City"],
            "prov": ["Host Prov"],
            "postal": ["Host Postal Code"],
            "facility": ["Facility Name", "Facility Name Reverse"],
        },
        has_viewer_fixes=True,
    ),
    Form(
        "bronze_medallion",
        template_id=4,
        file_pattern="Bronze_Medallion_Test_Sheet_{n}.pdf",
        slots=_nested_slots("1", 6) + _nested_slots(".0", 7),
        stems=_BRONZE_STEMS,
        host_fields=_BRONZE_HOST_FIELDS,
    ),
    Form(
        "bronze_star",
        template_id=5,
        file_pattern="Bronze_Star_Test_Sheet_{n}.pdf",
        slots=_suffix_numbered_slots(6) + _nested_slots("", 7),
        stems=_BRONZE_STEMS,
        host_fields=_BRONZE_HOST_FIELDS,
    ),
    Form(
        "bronze_cross",
        template_id=6,
        file_pattern="Bronze_Cross_Test_Sheet_{n}.pdf",
        slots=_CROSS_SLOTS,
        stems=_BRONZE_STEMS,
        overrides={
            (9, "street"): ["9Address1.1.1.0", "Address1.1.1.0X"],
            (10, "name"): ["10"],
        },
        host_fields=_BRONZE_HOST_FIELDS,
    ),
    Form(
        "bronze_cross_draft",
        template_id=6,
        file_pattern="Bronze_Cross_Filled_{n}.pdf",
        slots=_CROSS_SLOTS,
        stems=_BRONZE_STEMS,
        overrides={
            (9, "street"): [
                "Address1.1.1.0X",
                "Address1.1.1",
                "Address1.1.1.0",
                "Address1.1.0",
                "Address1.0",
                "Address1",
                "Address1.1",
                "Text2",
                "Text16",
                "Text17",
            ],
            (10, "name"): ["10"],
        },
    ),
    Form(
        "national_lifeguard",
        template_id=7,
        file_pattern="NL_Pool_Sheet_{n}.pdf",
        slots=_prefix_numbered_slots(8),
        stems={
            "last": "",
            "first": ".4",
            "street": ".5",
            "city": ".6",
            "prov": ".7",
            "postal": ".8",
            "email": ".9",
            "phone": ".10",
            "yyyy": ".11",
            "mm": ".12",
            "dd": ".13",
        },
        host_fields={
            "name": ["Host Name"],
            "area": ["Host Area", "Exam Area"],
            "phone": ["Host Phone", "Exam Phone"],
            "street": ["Host Street"],
            "city": ["Host City"],
            "prov": ["Host Prov"],
            "postal": ["Host Postal"],
            "facility": ["Exam Facility"],
        },
        has_viewer_fixes=True,
    ),
    Form(
        "leadership",
        template_id=8,
        file_pattern="Leadership_{n}_{kind}.pdf",
        slots=_prefix_numbered_slots(9),
        stems={
            "name_raw": ".1",
            "address": ".2",
            "phone": ".3",
            "email": ".4",
            "dob": ".5",
            "number": ".0",
        },
        first_slots={"number": 4},
        continues_at=4,
        total_field="Total Enrolled",
        host_fields={
            "name": ["Host Name"],
            "area": ["Host Area", "Host Facility Area"],
            "phone": ["Host Phone", "Host Facility Phone"],
            "street": ["Host Street"],
            "city": ["Host City"],
            "prov": ["Host Province"],
            "postal": ["Host Postal"],
            "facility": ["Host Facility"],
            "fees_attached": ["Exam Fees Attached"],
        },
        has_viewer_fixes=True,
    ),
)


def build_form_tables(
    spark: SparkSession, forms: tuple[Form, ...] = STANDARD_FORMS
) -> dict[str, DataFrame]:
    """Build the ``forms``, ``form_stems``, ``field_overrides`` and ``host_fields`` tables."""
    rows_by_table = {
        "forms": [_to_form_row(form) for form in forms],
        "form_stems": [
            (form.form_id, attr, stem, form.first_slots.get(attr, 1), seq)
            for form in forms
            for seq, (attr, stem) in enumerate(form.stems.items(), 1)
        ],
        "field_overrides": [
            (form.form_id, slot, attr, targets)
            for form in forms
            for (slot, attr), targets in form.overrides.items()
        ],
        "host_fields": [
            (form.form_id, name, host_key)
            for form in forms
            for host_key, names in form.host_fields.items()
            for name in names
        ],
    }
    return {
        name: spark.createDataFrame(rows, SCHEMAS[name])
        for name, rows in rows_by_table.items()
    }


def _to_form_row(form: Form) -> dict:
    next_first_slot = form.continues_at or 1
    return {
        "form_id": form.form_id,
        "template_id": form.template_id,
        "first_capacity": len(form.slots),
        "next_capacity": len(form.slots) - next_first_slot + 1,
        "next_first_slot": next_first_slot,
        "file_pattern": form.file_pattern,
        "total_field": form.total_field,
        "drop_front_page": form.continues_at is not None,
        "need_appearances": form.has_viewer_fixes,
        "keep_layers": form.has_viewer_fixes,
        "slots": form.slots,
        "template_file": TEMPLATE_FILES.get(form.template_id),
    }
