import numpy as np
import pytest

#: Invented words; the texts of these tests are made up from them.
WORDS = [a + b + c for a in ("ba", "ko", "mi", "tu", "re") for b in ("lo", "sha", "ni", "ve") for c in ("", "n", "rta", "sk", "ul")]


@pytest.fixture()
def prose():
    """prose(words, seed): sentences of invented words."""
    def make(count, seed):
        random = np.random.default_rng(seed)
        out = []
        while len(out) < count:
            sentence = list(random.choice(WORDS, random.integers(5, 12)))
            sentence[-1] += "."
            out += sentence
        return " ".join(out[:count])

    return make
