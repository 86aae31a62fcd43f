"""The input tables: Parquet files or folders called ``<name>.parquet`` in one data folder."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from sheetmill import storage
from sheetmill.execution import is_small

MAX_BATCH_BYTES = 256 << 30

SCHEMAS = {
    "roster_rows": """
        roster_id bigint, line_no bigint, calendar_name string, supervisor string,
        event_status string, text_box4 string, text_box12 string, alert string,
        service_row_number string, attendee_name string, attendee_phone string,
        date_of_birth string, email string, street string, city string, state_provicne string,
        postal_code string, province string, loaded_at timestamp""",
    "rosters": """
        roster_id bigint, host_id bigint, form_ids array<string>, header_names array<string>,
        exported_at timestamp""",
    "roster_files": """
        file_id bigint, host_id bigint, file_path string, form_id string, uploaded_at timestamp,
        content binary""",
    "render_log": """
        log_id bigint, roster_id bigint, form_id string, sheet_no bigint, status string,
        message string, logged_at timestamp""",
    "forms": """
        form_id string, template_id bigint, first_capacity int, next_capacity int,
        next_first_slot int, file_pattern string, total_field string, drop_front_page boolean,
        need_appearances boolean, keep_layers boolean,
        slots array<struct<prefix: string, suffix: string>>, template_file string""",
    "form_stems": "form_id string, attr string, stem string, first_slot int, seq int",
    "field_overrides": "form_id string, slot int, attr string, targets array<string>",
    "host_fields": "form_id string, field_name string, host_key string",
    "host_settings": "host_id bigint, host_key string, host_value string",
    "templates": "template_id bigint, series string, published_at timestamp, content binary",
    "field_labels": "template_id bigint, node_no int, label string, slot int",
    "host_labels": "template_id bigint, node_no int, host_key string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


class _LazyTable:
    """A descriptor that lazily reads the table with the same name as its attribute."""

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, tables: "FormSettings | None", owner: type) -> DataFrame:
        return self if tables is None else tables.read(self.name)


class FormSettings:
    """Lookup tables that describe forms and hosts.

    A table passed as a keyword argument overrides the one in ``data_dir``. The others are
    loaded lazily, so a missing table raises an error only when a job accesses it.
    """

    forms = _LazyTable()
    form_stems = _LazyTable()
    field_overrides = _LazyTable()
    host_fields = _LazyTable()
    host_settings = _LazyTable()

    def __init__(
        self, spark: SparkSession, data_dir: str, **overrides: DataFrame
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self._frames = overrides

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read.schema(SCHEMAS[name])
            df = reader.parquet(table_path(self.data_dir, name))
            # Coalesce small lookup tables to one partition to group and rank without a shuffle.
            is_lookup = hasattr(FormSettings, name) and is_small(df)
            self._frames[name] = df.coalesce(1) if is_lookup else df
        return self._frames[name]

    def replace(self, **overrides: DataFrame) -> Self:
        """Return a copy with the given tables replaced."""
        return type(self)(self.spark, self.data_dir, **{**self._frames, **overrides})


class Tables(FormSettings):
    """All input tables: the lookup tables plus those that grow with the number of classes."""

    roster_rows = _LazyTable()
    rosters = _LazyTable()
    roster_files = _LazyTable()
    render_log = _LazyTable()
    templates = _LazyTable()
    field_labels = _LazyTable()
    host_labels = _LazyTable()

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        path = table_path(self.data_dir, name)
        if not storage.exists(self.spark, path):
            raise FileNotFoundError(path)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # readStream rejects a single file path but accepts a glob that matches a file or a folder.
        pattern = table_path(self.data_dir, f"{{{name}}}")
        return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(pattern)
