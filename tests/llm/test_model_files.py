"""Tests that fitted models are unchanged by a save/load round trip."""

import numpy as np
import pytest

from shelfspark.errors import SettingError
from shelfspark.llm.boosting import Forest, fit_forest
from shelfspark.llm.extraction import TokenWeights
from shelfspark.llm.language import LanguageModel
from shelfspark.llm.model_files import load_model, save_model

ROWS = np.random.default_rng(0).random((200, 3))
MODELS = [
    fit_forest(ROWS, 1.0 * (ROWS[:, 0] > 0.5), trees=5, depth=3, learning_rate=0.2),
    LanguageModel(
        ("aa", "it's"), ROWS[:, 0], ROWS.astype(np.float32), np.arange(3), ROWS[:0]
    ),
    TokenWeights({2**32 - 1: 1 / 3}),
]


@pytest.mark.parametrize("model", MODELS, ids=lambda model: type(model).__name__)
def test_save_load_round_trip_preserves_model(spark, tmp_path, model):
    path = str(tmp_path / "model")
    save_model(spark, model, path)
    np.testing.assert_equal(vars(load_model(spark, type(model), path)), vars(model))


def test_load_rejects_mismatched_model_type(spark, tmp_path):
    path = str(tmp_path / "model")
    save_model(spark, TokenWeights(), path)
    with pytest.raises(SettingError, match="holds no Forest"):
        load_model(spark, Forest, path)
