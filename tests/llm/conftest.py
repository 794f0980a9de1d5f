import os
import random

import pytest

WORDS = "the of and river stone light under over garden window quiet morning Äpfel größer niño été".split()


@pytest.fixture
def make_text():
    """Random texts from a small vocabulary, so that passages repeat; made up for the tests."""
    rng = random.Random(7)

    def make(n, vocabulary=400):
        return " ".join(f"{rng.choice(WORDS)}{rng.randrange(vocabulary)}" for _ in range(n))

    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
