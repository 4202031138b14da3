"""Archive lines as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slocast.sources.tables import ARCHIVE_SCHEMA
from slocast.sources.topics import read_files_stream


def read_archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive lines: first all that are there, in one micro-batch, then what is appended.

    The files of an archive may overlap in time, and a record is ignored after a later one of an
    earlier micro-batch, so a limit on files is only for archives whose files follow each other.
    """
    return read_files_stream(spark, path, ARCHIVE_SCHEMA, max_files_per_trigger)
