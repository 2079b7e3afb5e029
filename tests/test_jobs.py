"""Multi-step jobs against the same results computed in one piece."""

import pytest

from barsmith.operators import indicators as ind
from barsmith.operators import quality as qa
from barsmith.operators.staging import stage_bars
from barsmith.plans import daily_ingest as D
from barsmith.plans import nightly as N
from tests.conftest import data_dir


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_refresh_equals_full_rebuild(spark, folder):
    got = {(r["symbol"], r["date"]): r for r in N.run_incremental_indicator_refresh(spark, data_dir(folder)).collect()}
    after = D.run_ingest_daily_bars(spark, data_dir(folder))
    want = {(r["symbol"], r["date"]): r for r in ind.indicator_panel(stage_bars(after)).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        for c in ind.PANEL_COLUMNS[2:]:
            assert _close(g[c], w[c]), (k, c, g[c], w[c])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_cycle_checks_the_ingested_table(spark, folder):
    got = {(r["model"], r["column_name"]): tuple(r)[2:] for r in N.run_daily_cycle(spark, data_dir(folder)).collect()}
    after = D.run_ingest_daily_bars(spark, data_dir(folder))
    verdicts = {(r["model"], r["column_name"]): tuple(r)[2:] for r in qa.panel_checks(ind.indicator_panel(stage_bars(after))).collect()}
    passed = all(v[0] == 0 for v in verdicts.values())
    assert got == {k: v + (passed,) for k, v in verdicts.items()}
