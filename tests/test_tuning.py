"""Cross-validation of forests on the stored segments."""
from wayfare.learning import features, models


def test_large_forests_are_trained_one_after_another():
    assert models.forests_at_once(150, most=5) == 5
    assert models.forests_at_once(150_000, most=5) == 1
    assert models.forests_at_once(150_000, trees=100, depth=8) == 4
