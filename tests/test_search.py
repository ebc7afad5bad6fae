"""Test grid search candidate generation and parameter validation."""

import numpy as np
import pandas as pd
import pytest
from twofold.errors import InputError
from twofold.learners.families import MODEL_FAMILIES


def test_candidates_follow_declared_order():
    assert [tuple(params.values()) for params in MODEL_FAMILIES["RF"].candidates()] == [
        (depth, n_trees) for depth in (None, 10, 20) for n_trees in (150, 300)
    ]
    assert sum(len(family.candidates()) for family in MODEL_FAMILIES.values()) == 19
    with pytest.raises(InputError, match="Unknown settings"):
        MODEL_FAMILIES["GB"].candidates({"depth": [1]})
