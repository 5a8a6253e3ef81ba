"""Document sizes in flat token files against a plain loop over the ids. All ids are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from segscope.llm.token_counts import count_tokens

END = 9


def sizes(ids: list[int]) -> list[tuple]:
    """(ordinal, start, n_tokens, ended) of each document."""
    found, start = [], 0
    for place, token in enumerate(ids):
        if token == END:
            found.append((len(found), start, place - start, True))
            start = place + 1
    return found + [(len(found), start, len(ids) - start, False)] * (start < len(ids))


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_counts_match_a_plain_loop(spark, tmp_path, block):
    rng = random.Random(4)
    files = {
        "none": [],
        "one end": [END],
        "ends at block edges": [1] * 6 + [END] + [2] * 6 + [END, END] + [3] * 5 + [END],
        "no last end": [END, 1, 2, 3],
        "no end": [5] * 30,
        "random": [rng.choice([1, 2, 3, END]) for _ in range(400)],
    }
    rows, expected = [], set()
    for name, ids in files.items():
        path = tmp_path / f"{name.replace(' ', '-')}.bin"
        path.write_bytes(np.array(ids, "<u2").tobytes())
        rows.append((path.as_uri(), len(ids)))
        expected |= {(path.as_uri(), *row) for row in sizes(ids)}
    found = count_tokens(spark.createDataFrame(rows, "path string, tokens long"), END, block)
    found = [tuple(row) for row in found.select("path", "ordinal", "start", "n_tokens", "ended").collect()]
    assert len(found) == len(expected) and set(found) == expected
