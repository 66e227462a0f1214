"""Helpers for comparing the latent space fitted during leak detection with an exact SVD."""

from random import Random

import numpy as np
import pyarrow as pa

from tallyline.llm import decontamination
from tallyline.llm.latent_space import LatentSpace, Passages, fit_latent_space


def generate_short_texts() -> tuple[str, list[str]]:
    """Generate a benchmark item and 40,000 single-passage texts, starting with the item itself.

    The vocabulary is small enough that the randomised SVD is exact.
    """
    rng = Random(5)
    vocabulary = [f"w{n}" for n in range(12)]
    item = " ".join(vocabulary[:8])
    return item, [item, *(" ".join(rng.sample(vocabulary, 3)) for _ in range(39_999))]


def capture_fitted_spaces(monkeypatch) -> list[LatentSpace]:
    """Patch decontamination's fit_latent_space to record each result in the returned list."""
    spaces = []

    def fit_and_record(*args):
        spaces.append(fit_latent_space(*args))
        return spaces[-1]

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_and_record)
    return spaces


def assert_fitted_on_all(space: LatentSpace, item: str, texts: list[str]) -> None:
    """Assert that the basis matches the singular vectors of all texts plus the item.

    The item is weighted as heavily as all the texts combined.
    """
    terms = Passages.of(pa.array([*texts, *[item] * len(texts)])).terms
    matrix = np.zeros((len(terms), space.rows.max() + 1))
    np.put_along_axis(matrix, space.rows[terms], space.weights(terms), axis=1)
    exact = np.linalg.svd(matrix[:, 1:], full_matrices=False).Vh
    fitted = space.basis[1 : len(exact) + 1, : len(exact)]
    np.testing.assert_allclose(np.abs(exact @ fitted), np.eye(len(exact)), atol=5e-3)
