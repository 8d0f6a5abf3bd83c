"""Bounded samples of labelled rows, and the logistic fit the classifiers share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row belongs to the fold that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def sample_by_label(rows: DataFrame, label_col: str, id_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each non-null label value, or all where there are fewer.

    Rows are chosen by a hash of their id, so the choice is the same in every run and does
    not depend on the order or the partitions of the input.
    """
    rows = rows.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    counts = rows.groupBy(label_col).count().collect()
    if not counts:
        return rows
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r[0], int(_SCALE * min(1.0, per_label / r[1])))])
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(_SCALE)) < shares[F.col(label_col)])


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_cols: list[str], per_label: int) -> DataFrame:
    """A bounded sample of the labelled documents outside the held-out fold.

    An id with several labels takes the largest. The sample's ids are few by construction
    and are sent to every task, so the documents are not shuffled.
    """
    known = labels.where(f"{id_col} IS NOT NULL").groupBy(id_col).agg(F.max(label_col).alias("label"))
    chosen = sample_by_label(known.where(~held_out(id_col)), "label", id_col, per_label)
    return docs.select(id_col, *text_cols).join(F.broadcast(chosen), id_col)


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a ridge logistic regression by Newton's method, the intercept last.

    Without rows of both classes the intercept alone carries the smoothed class share.
    """
    x = np.column_stack([x, np.ones(len(x))])
    w = np.ones(len(x)) if weights is None else weights
    beta = np.zeros(x.shape[1])
    share = ((w * y).sum() + 0.5) / (w.sum() + 1)
    beta[-1] = np.log(share / (1 - share))
    if not 0 < y.sum() < len(y):
        return beta
    penalty = np.full(len(beta), ridge)
    penalty[-1] = 1e-6
    for _ in range(50):
        p = sigmoid(x @ beta)
        gradient = x.T @ (w * (y - p)) - penalty * beta
        step = np.linalg.solve((x.T * (w * np.maximum(p * (1 - p), 1e-6))) @ x + np.diag(penalty), gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
