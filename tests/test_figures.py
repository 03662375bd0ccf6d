"""Figures that the loads return against a recount with plain Python."""

from __future__ import annotations

import pytest

from feedyard.plans import quake_load
from feedyard.plans.feeds import feeds_load_figures
from feedyard.sources.landed import RESPONSES_DDL
from tests import brute


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_figures_equal_a_recount(spark, data_dir, folder):
    got = {r.table_name: tuple(r)[1:] for r in feeds_load_figures(spark, f"{data_dir}/{folder}").collect()}
    feeds = {f: brute.rows(f"{data_dir}/{folder}/{f}_responses.parquet") for f in ("joke", "person", "quake")}
    before = {f: brute.rows(f"{data_dir}/{folder}/{f}_snapshot.parquet") for f in ("joke", "person")}

    def figures(fetches, delivered, prior, total):
        """``delivered`` has the rows of each fetch that loads."""
        rows = sum(delivered)
        return len(delivered), len(fetches) - len(delivered), rows, total - prior, rows - (total - prior), total

    loaded = [1 for f in feeds["joke"] if brute.joke_outcome(f) == "loaded"]
    expected = {"jokes": figures(feeds["joke"], loaded, len(before["joke"]), len(brute.joke_table(before["joke"], feeds["joke"])))}
    results = [len(res) for outcome, res in map(brute.person_outcome, feeds["person"]) if outcome == "loaded"]
    tables = brute.person_tables(before["person"], feeds["person"])
    for name, table, prior in zip(("persons", "person_locations", "person_logins"), tables, (len(before["person"]), 0, 0)):
        expected[name] = figures(feeds["person"], results, prior, len(table))
    outcomes = brute.quake_outcomes(feeds["quake"]).values()
    history = [len(r) for outcome, r in outcomes if outcome in ("history_only", "warehouse")]
    expected["quake_history"] = figures(feeds["quake"], history, 0, sum(history))
    events = [len(r) for outcome, r in outcomes if outcome == "warehouse"]
    for name in ("quake_events", "quake_locations", "quake_observations", "quake_sources"):
        expected[name] = figures(feeds["quake"], events, 0, len(brute.quake_fact(feeds["quake"])))
    assert got == expected


def test_an_empty_load_has_figures_too(spark, tmp_root):
    done = quake_load.run_quakes(spark.createDataFrame([], RESPONSES_DDL), tmp_root, history=False)
    assert {tuple(f) for f in done["figures"].values()} == {(0,) * 6}
