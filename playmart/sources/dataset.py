"""A folder of Parquet inputs: the typed history and the next raw delivery."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.schema import (
    FILE_PROVENANCE_FIELDS,
    LINE_PROVENANCE_FIELDS,
    STAGING_EVENTS,
    STAGING_SONGS,
    to_ddl,
    make_fields,
)
from playmart.sources import path_list

SCHEMAS = {
    "listen_events": to_ddl(STAGING_EVENTS.fields),
    "song_catalog": to_ddl(STAGING_SONGS.fields),
    "log_lines": to_ddl([*LINE_PROVENANCE_FIELDS, *make_fields(line="string")]),
    "song_files": to_ddl([*FILE_PROVENANCE_FIELDS, *make_fields(body="string")]),
    "log_paths": to_ddl(make_fields(ordinal="bigint", json_path="string")),
}

# A stream processes a backlog in micro-batches of about this many bytes of input files.
MICRO_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Dataset:
    """Reader for the inputs in `folder`. Each is a Parquet file or folder named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read an input as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", MICRO_BATCH_BYTES
        )
        # A plain path must be a folder, whereas a glob can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @property
    def events(self) -> DataFrame:
        return self.read("listen_events")

    @property
    def catalog(self) -> DataFrame:
        return self.read("song_catalog")

    @property
    def log_lines(self) -> DataFrame:
        return self.read("log_lines")

    @property
    def song_files(self) -> DataFrame:
        return self.read("song_files")

    @property
    def paths(self) -> path_list.PathList:
        return path_list.from_table(self.read("log_paths"))
