"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of the shifted matrix has eigenvalue 1 for every eigenvalue
above the shift and -1 for every one below.  It gives the projector on the
first kind, whose range and complement split the problem in two.  The polar
factor comes from the dynamically weighted Halley iteration, which needs QR
factorizations and products only.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The unitary polar factor of a symmetric matrix, by the QR form of the weighted Halley iteration."""
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    least = _EPS  # no singular value that counts is smaller
    while True:
        d = (4 * max(0.0, 1 - least ** 2) / least ** 4) ** (1 / 3)
        a = np.sqrt(1 + d) + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - least ** 2) / (least ** 2 * np.sqrt(1 + d)))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))[0]
        before, x = x, b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        least = min(1.0, least * (a + b * least ** 2) / (1 + c * least ** 2))
        if least > 1 - 1e-12 and np.linalg.norm(x - before) < _EPS ** (1 / 3):
            return x


def _split(matrix: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span the eigenvectors above a shift, and their number."""
    n = len(matrix)
    mean = np.trace(matrix) / n
    spread = np.linalg.norm(matrix - mean * np.eye(n)) / np.sqrt(n)
    # The mean lies between the eigenvalues; another shift serves if it is one of them itself.
    for step in (0, .01, -.01, .03, -.03, .1, -.1):
        projector = (polar_factor(matrix - (mean + step * spread) * np.eye(n)) + np.eye(n)) / 2
        above = round(np.trace(projector))
        if 0 < above < n and np.linalg.norm(projector @ projector - projector) < 1e-8:
            break
    basis = np.linalg.qr(projector @ rng.standard_normal((n, above)))[0]
    basis = np.linalg.qr(projector @ basis)[0]
    rest = rng.standard_normal((n, n - above))
    return np.linalg.qr(np.hstack([basis, rest - projector @ rest]))[0], above


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order, and unit eigenvectors as columns."""
    matrix = (matrix + matrix.T) / 2
    scale, rng = np.linalg.norm(matrix), np.random.default_rng(0)
    vectors = np.eye(len(matrix))
    blocks = [(0, len(matrix))]
    while blocks:
        start, end = blocks.pop()
        part = vectors[:, start:end]
        inner = part.T @ matrix @ part
        if np.linalg.norm(inner - np.diag(np.diag(inner))) <= 4 * _EPS * scale:
            continue  # one direction, or equal eigenvalues
        basis, above = _split((inner + inner.T) / 2, rng)
        vectors[:, start:end] = part @ basis
        blocks += [(start, start + above), (start + above, end)]
    values = np.einsum("ij,ik,kj->j", vectors, matrix, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
