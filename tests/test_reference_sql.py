"""Every analysis that has reference SQL returns exactly what the SQL states.

Runs over the 0.01 scale tables and over the small folder of odd rows
(nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from segscope.operators.sql import load_all
from tests.analyses import ANALYSES
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for

SQL = load_all()
FOLDERS = ["sf0.01", "odd"]
_cons = {}


def _con(folder):
    if folder not in _cons:
        _cons[folder] = duck_for(data_dir(folder))
    return _cons[folder]


def test_every_sql_has_an_analysis():
    assert set(SQL) <= set(ANALYSES)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    result = ANALYSES[name](spark, data_dir(folder))
    assert_same(result, _con(folder), SQL[name])
