"""Creating the target tables in Spark's catalog before their first load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedyard import specs
from feedyard.session import configure, scratch_dir
from feedyard.sources import landed


@dataclass(frozen=True)
class Target:
    """Columns of a table as DDL, and the column that its files are divided by."""

    ddl: str
    partition: str | None = None


TARGETS = {
    "jokes": Target(specs.JOKES.ddl), "persons": Target(specs.PERSON.ddl), "person_locations": Target(specs.PERSON_LOCATION.ddl),
    "person_logins": Target(specs.PERSON_LOGIN.ddl), "quake_history": Target(f"{specs.QUAKE_HISTORY.ddl}, time_bucket string", "time_bucket"),
    "quake_events": Target(specs.QUAKE_FACT.ddl), "quake_locations": Target(specs.QUAKE_LOCATIONS.ddl),
    "quake_observations": Target(specs.QUAKE_OBSERVATIONS.ddl), "quake_sources": Target(specs.QUAKE_SOURCES.ddl),
}


def ensure_tables(spark: SparkSession, database: str, folder: str, targets: dict[str, Target] = TARGETS) -> None:
    """Create the database in ``folder`` and every target that it lacks; what exists keeps its columns and rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")
    for name, target in targets.items():
        divided = f"PARTITIONED BY (`{target.partition}`)" if target.partition else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({target.ddl}) USING parquet {divided}")


def described(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """One row per table and column, as the catalog has them, with the table's number of rows."""
    rows = []
    for name in names:
        count = spark.table(f"`{database}`.`{name}`").count()
        columns = spark.catalog.listColumns(f"`{database}`.`{name}`")
        rows += [(name, c.name, position, c.dataType, count) for position, c in enumerate(columns, 1)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, type string, rows bigint")


def tables_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Complete a database that has the joke and person tables only; what its nine tables look like then."""
    configure(spark)
    folder = scratch_dir(spark, "tables")
    database = folder.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{folder}'")
    for name, snapshot in (("jokes", landed.joke_snapshot), ("persons", landed.person_snapshot)):
        snapshot(spark, root).write.saveAsTable(f"`{database}`.`{name}`")
    ensure_tables(spark, database, folder)
    return described(spark, database, list(TARGETS))
