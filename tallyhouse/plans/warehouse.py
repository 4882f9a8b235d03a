"""Table storage of one warehouse: a root folder holding Parquet tables.

Dimension, lookup, control, staging and quarantine tables are written as new
numbered versions (``<root>/<table>/v000001``) and never overwritten in place:
overwriting a folder that the same plan reads would fail and leave it empty.
A version becomes current only once its write has committed and a row pointing to
it is appended to the manifest (``<root>/_manifest``), so readers never see a
partial table and a failed write leaves the previous version current.

The fact table is known date by date: the manifest names, for each replaced payment
date, the loads whose folders hold its current rows, and all other dates lie in the
table that was there first. A load writes only the dates it touches, and they become
current together with whatever else is registered in the same
:meth:`Warehouse.one_commit`, so an existing table of any size is taken over where
it lies and readers never see half a load.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.tables import stored
from tallyhouse.schema import (
    CONTROL_SCHEMA,
    FACT_SCHEMA,
    MERCHANT_DIM_SCHEMA,
    MERCHANT_FEED_SCHEMA,
    METHOD_SCHEMA,
    PAYMENT_FEED_SCHEMA,
    STATUS_SCHEMA,
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("payment_date", T.DateType()),
    ]
)

QUARANTINE_PAYMENT_SCHEMA = T.StructType(
    PAYMENT_FEED_SCHEMA.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))]
)
QUARANTINE_MERCHANT_SCHEMA = T.StructType(
    MERCHANT_FEED_SCHEMA.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))]
)

_LINE_KEY = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
FEED_PAYMENT_SCHEMA = T.StructType(_LINE_KEY + PAYMENT_FEED_SCHEMA.fields)
FEED_MERCHANT_SCHEMA = T.StructType(_LINE_KEY + MERCHANT_FEED_SCHEMA.fields)
FEED_REJECT_SCHEMA = T.StructType(
    _LINE_KEY + [T.StructField("line", T.StringType()), T.StructField("reasons", T.ArrayType(T.StringType()))]
)

# Merchant versions that a daily merge added or changed; the latest step holds a version's current values.
MERCHANT_CHANGE_SCHEMA = T.StructType(MERCHANT_DIM_SCHEMA.fields + [T.StructField("step", T.LongType())])

# Versioned tables of a warehouse and their schemas.
VERSIONED = {
    "staging_payments": PAYMENT_FEED_SCHEMA,
    "staging_merchants": MERCHANT_FEED_SCHEMA,
    "quarantine_payments": QUARANTINE_PAYMENT_SCHEMA,
    "quarantine_merchants": QUARANTINE_MERCHANT_SCHEMA,
    "load_control": CONTROL_SCHEMA,
    "dim_payment_method": METHOD_SCHEMA,
    "dim_payment_status": STATUS_SCHEMA,
    "dim_merchant": MERCHANT_DIM_SCHEMA,
    "merchant_changes": MERCHANT_CHANGE_SCHEMA,
    "feed_payments": FEED_PAYMENT_SCHEMA,
    "feed_merchants": FEED_MERCHANT_SCHEMA,
    "feed_rejects": FEED_REJECT_SCHEMA,
    "broken_facts": FACT_SCHEMA,
}
FACT_TABLE = "fact_payments"
# The path of what has no rows anywhere.
NO_PATH = ""


class Warehouse:
    """The tables of one warehouse root and their current versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[str, tuple[int, str]] | None = None
        self._dates: dict[dt.date, tuple[int, tuple[str, ...]]] = {}
        self._open_commit: list[tuple] | None = None

    # -- manifest ---------------------------------------------------------
    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def current_versions(self) -> dict[str, tuple[int, str]]:
        """table name -> (version, path) of every registered table.

        Read from the manifest once per Warehouse object and then kept up to date
        by this object's own writes (one writer per warehouse).
        """
        if self._versions is None:
            paths = F.sort_array(F.collect_set("path")).alias("paths")
            versions = self.manifest().groupBy("table_name", "payment_date", "version").agg(paths)
            newest = F.max(F.struct("version", "paths")).alias("v")
            rows = versions.groupBy("table_name", "payment_date").agg(newest).collect()
            self._versions = {r["table_name"]: (r["v"]["version"], r["v"]["paths"][-1]) for r in rows if r["payment_date"] is None}
            self._dates = {r["payment_date"]: (r["v"]["version"], tuple(r["v"]["paths"])) for r in rows if r["payment_date"] is not None}
        return dict(self._versions)

    @contextmanager
    def one_commit(self) -> Iterator[None]:
        """What is written inside becomes current in one step at the end, or not at all after an error."""
        self.current_versions()
        self._open_commit = []
        try:
            yield
            entries, self._open_commit = self._open_commit, None
            self._append(entries)
        except BaseException:
            self._versions = self._open_commit = None
            raise

    def exists(self, name: str) -> bool:
        return name in self.current_versions()

    # -- versioned tables -------------------------------------------------
    def read(self, name: str) -> DataFrame:
        if name == FACT_TABLE:
            return self.read_facts()
        current = self.current_versions().get(name)
        if current is None:
            raise KeyError(f"table {name} does not exist in {self.root}")
        # Read with the file's own types and cast, so adopted tables written by
        # other tools (for example with zone-adjusted timestamps) read alike.
        schema = VERSIONED[name]
        if current[1].startswith(f"{self.root}/"):
            return self.spark.read.schema(schema).parquet(current[1])  # written here: no need to look into its files
        return self.spark.read.parquet(current[1]).select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def write_version(self, name: str, df: DataFrame, written_at: dt.datetime | None = None) -> str:
        """Write ``df`` as the next version of ``name`` and make it current."""
        current = self.current_versions().get(name)
        version = 1 if current is None else current[0] + 1
        path = f"{self.root}/{name}/v{version:06d}"
        schema = VERSIONED[name]
        df.select([F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("errorifexists").parquet(path)
        self._register(name, version, path, written_at)
        return path

    def add_rows(self, name: str, df: DataFrame, written_at: dt.datetime | None = None) -> None:
        """Add the rows of ``df`` to table ``name`` without writing its other rows again.

        They go beside the current version's files; a table that was taken over from elsewhere is copied first.
        """
        _, path = self.current_versions()[name]
        if path.startswith(f"{self.root}/"):
            df.select([F.col(f.name).cast(f.dataType) for f in VERSIONED[name].fields]).write.mode("append").parquet(path)
        else:
            self.write_version(name, self.read(name).unionByName(df), written_at)

    def _register(
        self, name: str, version: int, path: str, written_at: dt.datetime | None, dates: Iterable[dt.date | None] = (None,)
    ) -> None:
        written_at = written_at or dt.datetime.now().replace(microsecond=0)
        entries = [(name, version, path, written_at, date) for date in dates]
        self.current_versions()
        if self._open_commit is None:
            self._append(entries)
        else:
            self._open_commit += entries
        for date in dates:
            if date is None:
                self._versions[name] = (version, path)
            else:
                current, paths = self._dates.get(date, (version, ()))
                self._dates[date] = (version, (*paths, path) if current == version else (path,))

    def _append(self, entries: list[tuple]) -> None:
        if entries:
            self.spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)

    def adopt(self, name: str, path: str) -> bool:
        """Register an existing Parquet table at ``path`` as the first version of
        ``name`` without copying it; later versions are written under the root.
        Returns False when ``name`` already exists."""
        if self.exists(name):
            return False
        self._register(name, 1, path, None)
        return True

    def create_if_missing(self, name: str, initial: DataFrame | None = None) -> bool:
        """Create ``name`` (empty, or from ``initial``) unless it exists; True if created."""
        if self.exists(name):
            return False
        if name == FACT_TABLE:
            self._register(FACT_TABLE, 0, NO_PATH, None)
            if initial is not None:
                self.replace_fact_dates(initial)
            return True
        df = initial if initial is not None else self.spark.createDataFrame([], VERSIONED[name])
        self.write_version(name, df)
        return True

    def stage_by_date(self, rows: DataFrame, date: str = "payment_date") -> DataFrame:
        """``rows`` stored in a new folder by their ``date`` and read back, for runs that read a few dates each."""
        path = f"{self.root}/staged-{uuid.uuid4().hex[:12]}"
        rows.hint("rebalance", date).write.partitionBy(date).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    # -- fact table ---------------------------------------------------------
    @property
    def fact_path(self) -> str:
        return f"{self.root}/{FACT_TABLE}"

    def read_facts(self) -> DataFrame:
        """Every payment date from the folders that hold its current rows."""
        _, first = self.current_versions().get(FACT_TABLE, (0, NO_PATH))
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields]
        parts = []
        if first != NO_PATH:
            parts.append(self.spark.read.parquet(first).select(columns))
            if self._dates:
                parts[0] = parts[0].where(~F.col("payment_date").isin(list(self._dates)))
        current = [(date, path) for date, (_, paths) in sorted(self._dates.items()) for path in paths]
        paths = [f"{path}/payment_date={date}" for date, path in current if path != NO_PATH]
        if paths:
            loaded = self.spark.read.schema(FACT_SCHEMA).option("basePath", self.fact_path).parquet(*paths)
            parts.append(loaded.select(*FACT_SCHEMA.fieldNames()))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], FACT_SCHEMA)

    def replace_fact_dates(
        self,
        df: DataFrame,
        dates: Iterable[dt.date] | None = None,
        written_at: dt.datetime | None = None,
        filled: Iterable[dt.date] | None = None,
        growing: Iterable[dt.date] = (),
    ) -> None:
        """Replace the facts of ``dates`` by the rows of ``df``, which has no others; by default of the dates it has.

        A date without rows in ``df`` is empty afterwards. Nothing else is read or written; the driver
        only sees the calendar days. A caller that knows on which dates ``df`` has rows passes them as
        ``filled``, and the new files are not looked through for them. Dates in ``growing``, which an earlier
        load replaced, keep their rows and get those of ``df`` beside them.
        """
        version = 1 + max((v for v, _ in self._dates.values()), default=0) if self.exists(FACT_TABLE) else 1
        path = f"{self.fact_path}/load={version:06d}-{uuid.uuid4().hex[:8]}"
        rows = df.select([F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields])
        layout_facts(rows).write.partitionBy("payment_date").parquet(path)
        if filled is None:
            written = self.spark.read.schema(FACT_SCHEMA).parquet(path).select("payment_date").distinct().collect()
            filled = [r["payment_date"] for r in written]
        filled = set(filled)
        growing = filled & set(growing)
        for date in sorted(growing):
            self._register(FACT_TABLE, self._dates[date][0], path, written_at, [date])  # the same version, one folder more
        self._register(FACT_TABLE, version, path, written_at, sorted(filled - growing))
        self._register(FACT_TABLE, version, NO_PATH, written_at, sorted(set(dates or ()) - filled))


    def replace_changed_dates(self, wanted: DataFrame, compare: Iterable[str] = FACT_SCHEMA.fieldNames()) -> list[dt.date]:
        """Make ``wanted`` the fact table, writing only payment dates whose rows differ in the columns to ``compare``.

        Each date's rows are compared by their number and two hash sums. ``wanted`` is made once and stored for
        that, since its joins cost more than its rows. Returns the dates written.
        """
        wanted = stored(wanted.select([F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields]), "wanted-facts")

        def digests(facts: DataFrame, name: str) -> DataFrame:
            row = list(compare)
            sums = [F.sum(f(*row).cast("decimal(38,0)")) for f in (F.xxhash64, F.hash)]
            return facts.groupBy("payment_date").agg(F.struct(F.count(F.lit(1)), *sums).alias(name))

        both = digests(self.read_facts(), "stored").join(digests(wanted, "wanted"), "payment_date", "full")
        dates = [r["payment_date"] for r in both.where(~F.col("stored").eqNullSafe(F.col("wanted"))).collect()]
        if dates:
            self.replace_fact_dates(wanted.where(F.col("payment_date").isin(dates)), dates)
        return dates


def layout_facts(df: DataFrame) -> DataFrame:
    """Cluster facts by date and sort within a date by method and status keys.

    The rebalance hint shuffles rows by date so each date lands in few files (a
    date filter then reads few files), while AQE splits a very large date over
    several tasks and merges small ones; it needs no sampling pass over the input.
    """
    return df.hint("rebalance", "payment_date").sortWithinPartitions(
        "payment_date", "payment_method_fk", "payment_status_fk"
    )
