"""Clean typed tables, loaded from the landing tables day by day.

Each source keeps its own tables under ``<root>/<source>/``. Every load adds
one folder ``load=<number>`` with

- ``rows``: the typed rows of the lines it loaded;
- ``quarantine``: its malformed lines with the reason;
- ``ledger``: one narrow row per line read, by day of landing;
- ``files``: per file and day of landing, how many lines were read, loaded,
  found to be copies or malformed.

The folder appears by one atomic rename. So a stopped load leaves nothing that
a reader or a later load would see, and lines in the ledger are never loaded
again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.lookups import sized
from ..functions.rules import utc_date
from ..operators import ingest
from ..session import remove_stored, stored
from .reports import list_children, publish_atomically

COUNTS = ("lines_read", "lines_loaded", "copies", "malformed")


class TypedTable:
    """The stored typed table of one source (a landing table's name)."""

    def __init__(self, spark: SparkSession, root: str, source: str):
        self.spark = spark
        self.source = source
        self.root = f"{root.rstrip('/')}/{source}"

    def _loads(self) -> list[str]:
        return sorted(name for name in list_children(self.spark, self.root) if name.startswith("load="))

    def _read(self, part: str) -> DataFrame | None:
        folders = [f"{self.root}/{load}/{part}" for load in self._loads()]
        if not folders:
            return None
        # Parts are read one by one, as each has partition folders of its own.
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(folder) for folder in folders])

    def rows(self) -> DataFrame | None:
        """All loaded typed rows; None before the first load."""
        return self._read("rows")

    def quarantine(self) -> DataFrame | None:
        """All malformed lines: source, line_id, line, reason."""
        return self._read("quarantine")

    def counts(self) -> DataFrame | None:
        """Lines read, loaded, copied and malformed per day of landing."""
        files = self._read("files")
        if files is None:
            return None
        return files.groupBy(F.lit(self.source).alias("source"), "load_date").agg(*[F.sum(c).alias(c) for c in COUNTS])

    def _pending(self, lines: DataFrame, through: str | None) -> DataFrame | None:
        """Lines of the days up to ``through`` that no load has read yet.

        A day is looked at again only if it holds more lines than were read, so
        lines that land on a day after it was loaded are found as well.
        """
        dated = lines.withColumn("load_date", utc_date(F.col("landed_at")))
        if through is not None:
            dated = dated.where(F.col("load_date") <= F.lit(through).cast("date"))
        counts = self.counts()
        landed = dated.groupBy("load_date").count()
        if counts is None:
            return None if landed.isEmpty() else dated
        # One row per day reaches the driver.
        days = landed.join(counts, "load_date", "left").where(F.coalesce("lines_read", F.lit(0)) < F.col("count"))
        grown = {row["load_date"]: row["lines_read"] for row in days.select("load_date", "lines_read").collect()}
        if not grown:
            return None
        pending = dated.where(F.col("load_date").isin(list(grown)))
        begun = [day for day, read in grown.items() if read]
        if begun:
            known = self._read("ledger").where(F.col("load_date").isin(begun)).select("line_id")
            pending = pending.join(known, "line_id", "left_anti")
        return pending

    def _loaded_before(self, decided: DataFrame) -> DataFrame | None:
        """(file_name, line_no) loaded earlier from the files of these lines.
        Only the days on which those files landed are read."""
        files = self._read("files")
        if files is None:
            return None
        names = sized(stored(decided.where(F.col("file_name").isNotNull()).select("file_name").distinct(), "file-names")[0])
        days = [r[0] for r in files.join(names, "file_name", "left_semi").select("load_date").distinct().collect()]
        if not days:
            return None
        earlier = self._read("ledger").where(F.col("load_date").isin(days) & (F.col("outcome") == "loaded"))
        return earlier.join(names, "file_name", "left_semi").select("file_name", "line_no", F.lit(True).alias("_before"))

    def load(self, lines: DataFrame, through: str | None = None) -> bool:
        """Load the lines of every day up to ``through`` (yyyy-mm-dd, default: all)
        that aren't loaded yet; False when there are none.

        Valid lines that share a file and line number are one line. The one that
        landed first is loaded, the others are copies, whatever day they came.
        """
        pending = self._pending(lines, through)
        if pending is None:
            return False
        parsed = ingest.PARSERS[self.source](pending)
        malformed = F.col("reason").isNotNull()
        # Lines without a file, and malformed ones, stand alone, so no group is large.
        alone = F.when(F.col("file_name").isNull() | malformed, F.col("line_id"))
        # Malformed lines sort last, so the quarantine's scan skips the pages before them.
        order = Window.partitionBy(malformed, "file_name", "line_no", alone).orderBy("landed_at", "line_id")
        outcome = F.when(malformed, "malformed").when(F.row_number().over(order) > 1, "copy").otherwise("loaded")
        # Only the quarantine needs a line's text, so that of valid lines isn't shuffled or stored.
        parsed = parsed.withColumn("line", F.when(malformed, F.col("line")))
        decided, path = stored(parsed.withColumn("outcome", outcome).drop("landed_at"), "decided-lines")
        paths = [path]
        before = self._loaded_before(decided)
        if before is not None:
            again = (F.col("outcome") == "loaded") & F.col("_before").isNotNull()
            joined = decided.join(before, ["file_name", "line_no"], "left")
            decided, path = stored(joined.withColumn("outcome", F.when(again, "copy").otherwise(F.col("outcome"))), "decided-lines")
            paths.append(path)

        def write(path: str) -> None:
            ingest.TYPED_ROWS[self.source](decided.where(F.col("outcome") == "loaded")).write.parquet(f"{path}/rows")
            ingest.quarantine(decided, self.source).write.parquet(f"{path}/quarantine")
            ledger = decided.select("line_id", "file_name", "line_no", "outcome", "load_date")
            ledger.hint("rebalance", "load_date").write.partitionBy("load_date").parquet(f"{path}/ledger")
            kinds = {"lines_loaded": "loaded", "copies": "copy", "malformed": "malformed"}
            decided.groupBy("file_name", "load_date").agg(
                F.count(F.lit(1)).alias("lines_read"), *[F.count_if(F.col("outcome") == kind).alias(name) for name, kind in kinds.items()]
            ).write.parquet(f"{path}/files")

        loads = self._loads()
        number = int(loads[-1].split("=")[1]) + 1 if loads else 1
        if not publish_atomically(self.spark, write, f"{self.root}/load={number:06d}"):
            raise RuntimeError(f"another load of {self.source} finished first; run this one again")
        for path in paths:
            remove_stored(self.spark, path)
        return True


def load_typed_tables(tables: dict[str, DataFrame], root: str, through: str | None = None) -> DataFrame:
    """Load every landing table in ``tables`` (name -> lines) into its typed
    table under ``root`` and return the counts of all loads so far: source,
    load_date, lines_read, lines_loaded, copies, malformed.

    Running it again loads only what has landed since. A run that was stopped
    goes on with the tables it had not finished.
    """
    counts = []
    for source, lines in tables.items():
        table = TypedTable(lines.sparkSession, root, source)
        table.load(lines, through)
        loaded = table.counts()
        if loaded is not None:
            counts.append(loaded)
    if not counts:
        schema = "source string, load_date date, " + ", ".join(f"{name} long" for name in COUNTS)
        return next(iter(tables.values())).sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, counts)
