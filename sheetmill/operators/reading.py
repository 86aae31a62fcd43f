"""User-configurable rules for parsing rosters, and candidate placement that applies them."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nullif

from sheetmill import storage
from sheetmill.execution import broadcast_if_small
from sheetmill.functions.dates import format_iso_date
from sheetmill.functions.spellings import parse_date_with_formats
from sheetmill.functions.text import MISSING_MARKERS, normalize_cell, trimmed
from sheetmill.operators.candidates import (
    DEFAULT_PROVINCE,
    STORED_COLUMNS,
    birth_date_text,
    get_line_columns,
    with_default_province,
)
from sheetmill.operators.placement import assign_slots, place_rows
from sheetmill.operators.requests import build_host_value_maps
from sheetmill.sinks.tables import Output
from sheetmill.sources.headers import (
    HeaderNames,
    validate_header_names,
    uses_header_alias,
    get_stored_column,
)
from sheetmill.sources.tables import FormSettings, Tables
from sheetmill.sources.uploads import (
    HEADER_NAMES,
    parse_upload_candidates,
    join_content,
)

_RULES_FILE = "reading_rules.json"


@dataclass
class ReadingRules:
    """Options for parsing exports that deviate from the standard format.

    ``header_names`` maps standard header names to the aliases that exports use.
    ``date_spellings`` lists extra date formats, such as ``d/M/yy`` or ``d/M/y HH:mm``, to try after
    the standard ones. ``missing_markers`` lists extra cell values to treat as missing; with
    ``only_these_markers`` they replace the defaults. ``default_province`` is printed when an export
    has no province column, unless the host has a value for the setting named by
    ``province_setting``. ``spellings_dir`` and ``roles_dir`` are the output directories of
    ``induce_date_spellings`` and ``learn_column_roles``; their per-host and per-upload proposals
    are used as the last fallback.
    """

    header_names: HeaderNames | None = None
    date_spellings: Sequence[str] = ()
    missing_markers: Sequence[str] = ()
    only_these_markers: bool = False
    default_province: str = DEFAULT_PROVINCE
    province_setting: str | None = None
    spellings_dir: str | None = None
    roles_dir: str | None = None

    def __post_init__(self) -> None:
        """Validate the options and normalize them so that equivalent rules compare equal."""
        self.header_names = dict(validate_header_names(self.header_names))
        self.date_spellings = list(self.date_spellings)
        self.missing_markers = sorted(self.missing_markers)
        self.spellings_dir = self.spellings_dir and str(self.spellings_dir)
        self.roles_dir = self.roles_dir and str(self.roles_dir)
        birth_date_text(self.date_spellings)

    def record(self, output: Output) -> None:
        """Save these rules alongside an output that is being built from scratch."""
        storage.write_text(
            output.spark, output.path(_RULES_FILE), json.dumps(asdict(self))
        )

    def continuing(self, output: Output) -> Self:
        """Return the rules saved with ``output``, saving these first if it has none.

        This keeps the output consistent across runs. A later run may omit the rules, but passing
        different ones raises ``ValueError``.
        """
        if not storage.exists(output.spark, output.path(_RULES_FILE)):
            self.record(output)
            return self
        saved_rules = type(self)(
            **json.loads(storage.read_text(output.spark, output.path(_RULES_FILE)))
        )
        if self not in (saved_rules, type(self)()):
            raise ValueError(
                f"{output.folder} was begun with other reading rules: {saved_rules}"
            )
        return saved_rules

    def place_rosters(
        self, rows: DataFrame, requests: DataFrame, tables: Tables
    ) -> DataFrame:
        """Return the placed candidates in the loaded ``rows``, with all printed columns.

        Each alias column is selected alongside its standard column, and a flag on the request,
        derived from the roster's header, picks between them. This avoids an extra join on the lines.
        """
        aliases = {
            column: (name, self.header_names[name])
            for column, name in HEADER_NAMES.items()
            if name in self.header_names
        }
        source_cols = STORED_COLUMNS | {
            f"own_{column}": get_stored_column(alias)
            for column, (_, alias) in aliases.items()
        }
        normalized_cols = (
            normalize_cell(source, self._markers()).alias(name)
            for name, source in source_cols.items()
        )
        if aliases:
            flags = (
                uses_header_alias(*names).alias(f"takes_{column}")
                for column, names in aliases.items()
            )
            requests = requests.join(
                tables.rosters.select("roster_id", *flags), "roster_id"
            )
        placed_df = place_rows(
            rows.select(*get_line_columns(rows), *normalized_cols), requests
        )
        resolved_cols = {
            column: expr(f"if(takes_{column}, own_{column}, {column})")
            for column in aliases
        }
        if "prov" in aliases:
            resolved_cols["has_province"] = expr("has_province OR takes_prov")
        return self._completed(placed_df.withColumns(resolved_cols), tables)

    def read_uploads(
        self, valid_uploads: DataFrame, settings: FormSettings
    ) -> DataFrame:
        """Run ``parse_upload_candidates`` with these rules. The uploads must have a ``host_id``."""
        if self.roles_dir:
            proposals = Output(settings.spark, self.roles_dir).read("proposals")
            proposed_headers = proposals.selectExpr(
                "file_id", "header_names AS own_names"
            )
            valid_uploads = valid_uploads.join(proposed_headers, "file_id", "left")
        candidates = parse_upload_candidates(
            valid_uploads, self.header_names, self._markers()
        )
        return self._completed(candidates, settings)

    def place_uploads(
        self, requests: DataFrame, uploads: DataFrame, settings: FormSettings
    ) -> DataFrame:
        """Return the placed candidates of the uploads in ``requests``, parsing only those uploads."""
        return assign_slots(
            self.read_uploads(join_content(requests, uploads), settings)
        )

    def _markers(self) -> tuple[str, ...]:
        return (
            *(() if self.only_these_markers else MISSING_MARKERS),
            *self.missing_markers,
        )

    def _completed(self, candidates: DataFrame, settings: FormSettings) -> DataFrame:
        """Apply the default province to ``prov`` and add the formatted birth date as ``born``."""
        province = lit(self.default_province)
        dob_text = birth_date_text(self.date_spellings)
        if self.province_setting:
            host_province = col("host_values")[self.province_setting].alias(
                "host_province"
            )
            hosts = build_host_value_maps(settings.host_settings).select(
                "host_id", host_province
            )
            candidates = candidates.join(broadcast_if_small(hosts), "host_id", "left")
            province = coalesce("host_province", province)
        if self.spellings_dir:
            hosts = Output(settings.spark, self.spellings_dir).read("proposals")
            candidates = candidates.join(broadcast_if_small(hosts), "host_id", "left")
            fallback_date = parse_date_with_formats(
                trimmed("dob_raw"), col("date_spellings")
            )
            dob_text = coalesce(
                nullif(dob_text, lit("")), format_iso_date(fallback_date)
            )
        return with_default_province(candidates, province).withColumn("born", dob_text)
