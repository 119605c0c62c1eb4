"""Versioned JSON exports that external readers can serve while the next version is written."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import Schema, conform_to_schema, to_ddl
from skyledger.session import require_shared_path
from skyledger.sources.files import Folder, find_last_file_number, literal_path


class JsonExport:
    """UTF-8 JSON Lines files in versioned subfolders, starting with `export-000001`.

    The highest-numbered subfolder is the current export. Each version is published by an atomic
    rename, and earlier versions are retained for readers that are still using them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: Schema):
        self._spark, self._schema = spark, schema
        self._home = Folder(spark, folder).address()

    def replace(self, documents: DataFrame) -> None:
        """Publish `documents` as a new export version, including null fields."""
        require_shared_path(self._spark, self._home)
        temp_dir = f"{self._home}/_{uuid.uuid4().hex}"
        conform_to_schema(documents, self._schema).write.json(
            temp_dir, ignoreNullFields=False
        )
        Folder(self._spark, temp_dir).move_to(self._numbered(self._last() + 1))

    def read(self) -> DataFrame:
        """Read the latest export, failing on any malformed record."""
        reader = self._spark.read.schema(to_ddl(self._schema))
        return reader.json(
            literal_path(self._numbered(self._last()).address()), mode="FAILFAST"
        )

    def _last(self) -> int:
        return find_last_file_number(lambda version: self._numbered(version).exists())

    def _numbered(self, version: int) -> Folder:
        return Folder(self._spark, f"{self._home}/export-{version:06d}")
