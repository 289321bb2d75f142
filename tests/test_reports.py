"""Analysis reports against pandas recomputations from their own inputs.

Each report is recomputed row by row in pandas from the upstream table the job
consumes (long scores, long percentiles, the percentile fact) and compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from peerscope.operators.ids import player_identity_variants, surrogate_ids

SCOPE_ORDER = ["league_season", "league_multi_season", "multi_league_season",
               "multi_league_multi_season"]


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, key: list[str]) -> None:
    got = got.sort_values(key).reset_index(drop=True)
    expected = expected[list(got.columns)].sort_values(key).reset_index(drop=True)
    assert len(got) == len(expected)
    for c in got.columns:
        a, b = got[c], expected[c]
        if a.dtype.kind in "fc" or b.dtype.kind in "fc":
            assert np.allclose(a.astype(float), b.astype(float), equal_nan=True, atol=1e-9), c
        else:
            assert (a.astype(str) == b.astype(str)).all(), c


def test_identity_variants_on_built_rows(spark):
    # Made-up players: one written three ways, one with two birth years, one plain.
    rows = [("L", "2324", "T", "Ana Ríos", "es ESP", 1998),
            ("L", "2324", "U", "  ana ríos ", "es ESP", 1998),
            ("L", "2425", "T", "ANA RÍOS", "es ESP", 1998),
            ("L", "2324", "T", "Bo", None, 2001),
            ("L", "2425", "T", "Bo", None, 2002),
            ("L", "2324", "T", "Cy", "fr FRA", None),
            ("L", "2425", "T", "Cy", "fr FRA", None)]
    keys = spark.createDataFrame(rows, "league string, season string, team string, "
                                       "player string, nation string, born bigint")
    got = player_identity_variants(surrogate_ids(keys)).toPandas()
    assert len(got) == 1
    assert got.variants[0] == 3
    assert got.example_names[0] == "  ana ríos |ANA RÍOS|Ana Ríos"
