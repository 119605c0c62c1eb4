"""Layout of a landing folder, which holds one small UTF-8 `.csv` file per location and crawl.

External programs write *loose* files directly to the folder. Spark writes files in *deliveries*.
Spark's writers cannot set file names, so on every file system the name is encoded in a directory:

    <folder>/_deliveries/<delivery>/shard=<n>/name=<percent-encoded file name>/part-*.txt

A later delivery appends to a file by adding another *part* under the same name. Shards let tasks
commit and list files in bulk. A name can have two prefixes: `~` means the trailing newline was
added by the writer, and `!` means the name is too long for a directory, so the path holds its hash
and the first line of the part holds the full name.

Folder listings skip `_deliveries`. Readers discover shards through the `_marks` journal, where a
delivery publishes markers for fully written shards, and track their position with a `Bookmark`.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

from skyledger.sources.files import Folder
from skyledger.sources.journal import Journal
from skyledger.sources.ledger import hour_period_sql, named_period_sql

DELIVERIES = "_deliveries"
MARKS = "_marks"
STAGED = "_staged"
FILES_PER_SHARD = 1_000
SHARDS_PER_MARKER = 16
MAX_NAME_LENGTH = 140
# Name of the delivery that restores archived files. It sorts before run and feed deliveries.
ARCHIVE = "archive"

# Maps each shard to its approximate file count.
Shards = dict[str, int]


class Bookmark(NamedTuple):
    """A reader's checkpoint: the last marker consumed and any unfinished shards up to it."""

    number: int = 0
    token: str = ""
    unfinished: Sequence[str] = ()


class Inbox:
    """The commit markers of a landing folder, which list shards as `<delivery>/shard=<n>`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.home = Folder(spark, folder)
        self.address = self.home.address()
        self._marks = Journal(spark, f"{self.address}/{MARKS}")

    def announce(self, shards: Sequence[str], files_per_shard: int) -> None:
        """Publish markers for shards. Marker size is capped so a stream can read one per batch."""
        for start in range(0, len(shards), SHARDS_PER_MARKER):
            file_counts = dict.fromkeys(
                shards[start : start + SHARDS_PER_MARKER], files_per_shard
            )
            self._marks.append(
                json.dumps({"token": uuid.uuid4().hex, "shards": file_counts})
            )

    def shards_since(self, bookmark: Bookmark = Bookmark()) -> tuple[Shards, Bookmark]:
        """Return the pending shards and the bookmark to save once they are processed."""
        start, end = self._own(bookmark), self.end()
        shards = dict.fromkeys(start.unfinished, FILES_PER_SHARD)
        for number in range(start.number + 1, end.number + 1):
            shards |= parse_marker_shards(self._marks.read(number))
        return shards, end

    def marks_since(self, bookmark: Bookmark) -> str:
        """Return a glob matching all existing and future markers after the bookmark."""
        return self._marks.glob_after(self._own(bookmark).number)

    def end(self) -> Bookmark:
        """Return a bookmark positioned at the latest marker."""
        number = len(self._marks)
        return Bookmark(number, self._token(number))

    def locate(self, shards: Shards) -> Shards:
        """Resolve shard names to fully qualified paths."""
        return {
            f"{self.address}/{DELIVERIES}/{name}": count
            for name, count in shards.items()
        }

    def _own(self, bookmark: Bookmark) -> Bookmark:
        """Reset the bookmark if it is from another folder or from before this one was emptied."""
        return (
            bookmark if bookmark.token == self._token(bookmark.number) else Bookmark()
        )

    def _token(self, number: int) -> str:
        return (
            json.loads(self._marks.read(number))["token"]
            if self._marks.holds(number)
            else ""
        )


def parse_marker_shards(marker_json: str) -> Shards:
    """Parse the shards listed in a marker."""
    return json.loads(marker_json)["shards"]


def part_period_sql() -> str:
    """Build SQL for the period of an `address`: its delivery, else its file name's capture hour."""
    delivery = r"nullif(regexp_extract(address, r'#([\w-]+)$'), '')"
    ts = r"regexp_extract(address, r'_(\d\d_\d\d_\d\d_\d\d-\d\d-\d{4})')"
    date_parts = (
        f"substr({ts}, {start}, {size})" for start, size in ((16, 4), (13, 2), (10, 2))
    )
    hour = f"concat_ws('-', {', '.join(date_parts)}) || ' ' || left({ts}, 2) || ':00'"
    hour_period = hour_period_sql(f"try_cast({hour} AS timestamp_ntz)")
    return f"coalesce(if({delivery} IS NULL, {hour_period}, NULL), {named_period_sql(delivery)})"


def get_feed_dir(root: str, download_path: str) -> str:
    """Return a feed's directory, escaping path segments to prevent traversal outside `root`."""

    def escape_segment(segment: str) -> str:
        escaped = (
            re.sub("^[._]", lambda m: f"%{ord(m[0]):X}", quote(segment, safe="")) or "%"
        )
        is_too_long = len(escaped) > MAX_NAME_LENGTH
        return hashlib.sha256(segment.encode()).hexdigest() if is_too_long else escaped

    return "/".join([root.rstrip("/"), *map(escape_segment, download_path.split("/"))])
