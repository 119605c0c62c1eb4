"""A file-based append-only log whose new entries can be found without listing the old ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import Folder, find_last_file_number, literal_path

_ENTRY_DIGITS = 8


class Journal:
    """Small text entries, numbered consecutively from 1. Entry 1234 is stored at `00/00/12/34`.

    Each directory has at most 100 children, so listing cost stays bounded as the journal grows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._home = Folder(spark, path)

    def __len__(self) -> int:
        return find_last_file_number(self.holds)

    def holds(self, number: int) -> bool:
        return self._home.holds(_to_nested_path(f"{number:0{_ENTRY_DIGITS}d}"))

    def read(self, number: int) -> str:
        return self._home.read_text(_to_nested_path(f"{number:0{_ENTRY_DIGITS}d}"))

    def append(self, text: str) -> None:
        """Append an entry. If two writers race for the same number, the second one fails."""
        parent, _, name = _to_nested_path(
            f"{len(self) + 1:0{_ENTRY_DIGITS}d}"
        ).rpartition("/")
        Folder(self._spark, f"{self._path}/{parent}").publish_text(name, text)

    def glob_after(self, number: int) -> str:
        """Return a glob matching exactly the entries after `number`, including future ones."""
        digits = f"{number:0{_ENTRY_DIGITS}d}"
        patterns = (
            _to_nested_path(
                [
                    *digits[:index],
                    f"[{int(digit) + 1}-9]",
                    *["[0-9]"] * (_ENTRY_DIGITS - index - 1),
                ]
            )
            for index, digit in enumerate(digits)
            if digit != "9"
        )
        return f"{literal_path(self._path)}/{{{','.join(patterns)}}}"


def stream_entries(spark: SparkSession, glob: str, batch_size: int) -> DataFrame:
    """Stream the text of the entries matching a `Journal.glob_after` pattern, oldest first."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=batch_size
    )
    return reader.text(glob, wholetext=True)


def _to_nested_path(digits: Sequence[str]) -> str:
    return "/".join(tens + ones for tens, ones in zip(digits[::2], digits[1::2]))
