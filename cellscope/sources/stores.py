"""Feeds read from where a network keeps them: catalog tables, partitioned ORC folders and CSV files.

Every job takes a :class:`Stores` in place of a folder of Parquet tables and then
reads nothing else.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.sources.schemas import TABLES
from cellscope.sources.tables import CSV_OPTIONS, dated_snapshot_scan, read_csv_text, read_partitioned


@dataclass(frozen=True)
class Stores:
    """Location of every feed.

    * ``tables``: catalog table per feed;
    * ``circle_tables``: per feed, a catalog table name with ``{circle}`` for each code of ``circles``;
    * ``orc``: per feed, an ORC folder partitioned as ``circle=<slug>/partition_date=<day>``;
    * ``csv``: per feed, a CSV file;
    * ``inventory``: the inventory's CSV files, a path with ``{yyyymmdd}`` for each of ``inventory_days``.
    """

    tables: Mapping[str, str] = field(default_factory=dict)
    circle_tables: Mapping[str, str] = field(default_factory=dict)
    circles: Sequence[str] = ()
    orc: Mapping[str, str] = field(default_factory=dict)
    csv: Mapping[str, str] = field(default_factory=dict)
    inventory: str | None = None
    inventory_days: Sequence[str] = ()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Feed ``name`` with its declared columns; those that a store lacks are NULL.

        Circle tables and inventory days carry their circle or date as a constant,
        so a filter on it leaves the other tables and files unread.
        """
        schema = TABLES[name]
        if name in self.tables:
            found = spark.table(self.tables[name])
        elif name in self.circle_tables:
            tables = [spark.table(self.circle_tables[name].format(circle=c)).withColumn("circle", F.lit(c)) for c in self.circles]
            found = reduce(DataFrame.unionByName, tables)
        elif name in self.orc:
            found = read_partitioned(spark, self.orc[name], schema, "orc")
        elif name in self.csv:
            found = read_csv_text(spark, self.csv[name], **CSV_OPTIONS)
        elif name == "cell_inventory" and self.inventory and self.inventory_days:
            days = [dated_snapshot_scan(spark, self.inventory, d, **CSV_OPTIONS).withColumn("snapshot_date", F.lit(d.replace("-", ""))) for d in self.inventory_days]
            found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), days)
        else:
            raise KeyError(f"no store holds feed {name}")
        return found.select(*[c.name if c.name in found.columns else F.lit(None).cast(c.dataType).alias(c.name) for c in schema])

    def __str__(self) -> str:
        """A name for what is derived from these stores."""
        return repr((dict(self.tables), dict(self.circle_tables), dict(self.orc), dict(self.csv), self.inventory))
