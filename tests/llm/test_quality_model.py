"""The additive model's tables against labels that only a pair of features explains."""

import numpy as np

from wolens.llm.quality_model import fit_additive


def test_pairs_tell_features_with_few_values_apart():
    # Good texts are those where both features are odd or both even; neither feature alone says anything.
    a, b = (v.ravel() for v in np.meshgrid(np.arange(5.0), np.arange(5.0)))
    x = np.tile(np.stack([a, b], 1), (40, 1))
    y = ((x[:, 0] + x[:, 1]) % 2 == 0).astype(int)
    model = fit_additive(x, y, np.ones(len(y)))
    assert ((model.probability(x) >= 0.5) == y).all()
    cells = model.pair_cells(model.bins(x))
    assert len(np.unique(cells, axis=0)) == 25


def test_one_value_everywhere_gives_the_share_of_good_texts():
    y = np.array([1, 0, 0, 0] * 50)
    model = fit_additive(np.zeros((200, 2)), y, np.ones(200))
    assert np.allclose(model.probability(np.zeros((1, 2))), 0.25, atol=0.01)
