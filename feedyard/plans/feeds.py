"""All three feeds loaded into their nine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedyard.operators.figures import LoadFigures
from feedyard.plans import jokes, persons, quake_load
from feedyard.session import configure, scratch_dir
from feedyard.sources import landed

# Table names for readers of the figures, by feed and by name in its store.
NAMES = {
    "jokes": {"jokes": "jokes"},
    "persons": {"person": "persons", "person_location": "person_locations", "person_login": "person_logins"},
    "quakes": {"history": "quake_history", "fact": "quake_events", "locations": "quake_locations", "observations": "quake_observations",
               "sources": "quake_sources"},
}


def feeds_load_figures(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed responses; per table the fetches used and skipped, and the rows delivered, inserted, updated and held."""
    configure(spark)
    out = scratch_dir(spark, "feeds")
    loads = {
        "jokes": jokes.run_jokes(landed.joke_responses(spark, root), f"{out}/jokes", landed.joke_snapshot(spark, root)),
        "persons": persons.run_persons(landed.person_responses(spark, root), f"{out}/persons", landed.person_snapshot(spark, root)),
        "quakes": quake_load.run_quakes(landed.quake_responses(spark, root), f"{out}/quakes"),
    }
    rows = [(name, *loads[feed]["figures"][table]) for feed, names in NAMES.items() for table, name in names.items()]
    return spark.createDataFrame(rows, "table_name string, " + ", ".join(f"{f} bigint" for f in LoadFigures._fields))
