"""Track the keys processed by earlier batches, at a cost independent of the number of batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import conform_with_missing_columns
from skyledger.sources.tables import Table

# Hour buckets wrap around after about 15 years, which bounds the number of periods for any data.
_HOUR_BUCKETS = 1 << 17


def hour_period_sql(timestamp_sql: str) -> str:
    """Build SQL mapping a local timestamp to an hourly period, independent of time zone."""
    return f"pmod(unix_date(date({timestamp_sql})) * 24L + hour({timestamp_sql}), {_HOUR_BUCKETS})"


def named_period_sql(name_sql: str) -> str:
    """Build SQL hashing a name to a negative period, which cannot collide with an hourly one."""
    return f"-1 - pmod(xxhash64({name_sql}), {_HOUR_BUCKETS})"


@dataclass(frozen=True)
class ProcessedKeyLedger:
    """A ledger of processed `keys`, appended one batch at a time.

    `period` is a SQL expression that derives a time bucket from the keys alone. Each batch stores
    its periods in the table metadata. A lookup opens only the batches that share a period with the
    input rows, and reads only those periods. Equal keys always have equal periods, so the result is
    exact even for late-arriving or malformed rows.
    """

    table: Table
    keys: Sequence[str]
    period: str

    def read(self) -> DataFrame:
        """Read all ledger entries."""
        return self.table.read().drop("period")

    def near(self, rows: DataFrame, batch: str) -> DataFrame:
        """Return the keys that batches other than `batch` recorded in the periods of `rows`."""
        _, folders, metadata = self.table.manifest()
        other_batches, periods = folders.keys() - {batch}, set()
        if other_batches:
            periods = {
                period
                for (period,) in rows.selectExpr(self.period).distinct().collect()
            }
        overlapping_batches = [
            name
            for name in other_batches
            if periods.intersection(metadata[_periods_metadata_key(name)])
        ]
        if not overlapping_batches:
            return self.table.read([]).select(*self.keys).limit(0)
        period_filter = f"period IN ({', '.join(map(str, sorted(periods)))})"
        return (
            self.table.read(overlapping_batches).where(period_filter).select(*self.keys)
        )

    def unseen(self, rows: DataFrame, batch: str) -> DataFrame:
        """Return the `rows` whose keys are not recorded, ignoring earlier attempts of `batch`."""
        return rows.join(self.near(rows, batch), list(self.keys), "anti")

    def record(self, rows: DataFrame, batch: str, /, **metadata) -> None:
        """Record `rows` as the entries of `batch`, replacing any earlier attempt."""
        entries_df = conform_with_missing_columns(
            rows.withColumn("period", F.expr(self.period)), self.table.schema
        )
        metadata[_periods_metadata_key(batch)] = F.collect_set("period")
        self.table.append(entries_df.sortWithinPartitions("period"), batch, **metadata)


def _periods_metadata_key(batch: str) -> str:
    return f"periods of {batch}"
