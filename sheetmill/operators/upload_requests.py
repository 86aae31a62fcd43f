"""Treat each valid upload as a roster with one request, using ``file_id`` as its ``roster_id``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sheetmill.operators.requests import filter_ready_requests, join_form_settings
from sheetmill.sources.tables import FormSettings


def get_ready_uploads(valid_uploads: DataFrame, settings: FormSettings) -> DataFrame:
    """Return the valid uploads whose request is ready, joined with their form settings."""
    requests = join_form_settings(
        valid_uploads.withColumn("roster_id", col("file_id")), settings.forms
    )
    return filter_ready_requests(requests, settings)
