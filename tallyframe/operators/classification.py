"""Linear softmax heads over feature vectors: fitting, class-mean stand-in heads,
prediction, cross-entropy metrics, and mini-batch Adam training with a per-epoch
history and the best checkpoint.

Weights are model-sized (classes x features); they travel to the tasks inside the
task closure, and every pass over the rows is a Spark job whose per-task results
(weights, loss, correct count) are added by a Spark aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_ROWS = 32
TASK_ROWS = 2048
MOST_TASKS = 1000
DECAY = (0.9, 0.999)


def class_means(df: DataFrame, features: str, label: str) -> tuple[list[int], np.ndarray]:
    """Labels present (ascending) and the element-wise mean vector of each."""
    rows = (df.where(F.col(features).isNotNull() & F.col(label).isNotNull())
            .select(label, array_to_vector(F.col(features)).alias("x"))
            .groupBy(label).agg(Summarizer.mean(F.col("x")).alias("mean")).orderBy(label).collect())
    return [r[label] for r in rows], np.array([r["mean"].toArray() for r in rows])


def linear_scores(features: str, weights: np.ndarray, bias: np.ndarray) -> Column:
    """array<double> of w_c . x + b_c per class, computed JVM-side."""
    x = F.col(features)
    scores = []
    for c in range(weights.shape[0]):
        w = F.array(*[F.lit(float(v)) for v in weights[c]])
        dot = F.aggregate(F.zip_with(x, w, lambda a, b: a.cast("double") * b), F.lit(0.0), lambda acc, v: acc + v)
        scores.append(dot + F.lit(float(bias[c])))
    return F.array(*scores)


def mean_head(labels: Sequence[int], means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stand-in head: score_c(x) = x . m_c - |m_c|^2 / 2 (nearest class mean)."""
    return means, -0.5 * (means ** 2).sum(axis=1)


def predict_from_scores(scores: Column, labels: Sequence[int]) -> tuple[Column, Column]:
    """(predicted label, best score); the smallest label wins a tie."""
    best = F.array_max(scores)
    lab = F.array(*[F.lit(int(v)) for v in labels])
    return F.element_at(lab, F.array_position(scores, best).cast("int")), best


def cross_entropy(scores: Column, label_pos: Column) -> Column:
    """log(sum exp(score)) - score of the true class, computed stably."""
    top = F.array_max(scores)
    lse = top + F.log(F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + F.exp(s - top)))
    return lse - F.element_at(scores, label_pos + 1)


def softmax_gradient(x: np.ndarray, y: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, float, int]:
    """Gradient of the mean cross-entropy of ``head`` (classes x features, the bias last),
    with the summed loss and the number of right predictions."""
    x = np.column_stack([x, np.ones(len(x))])
    scores = x @ head.T
    scores -= scores.max(axis=1, keepdims=True)
    chances = np.exp(scores)
    chances /= chances.sum(axis=1, keepdims=True)
    rows = np.arange(len(y))
    loss = -np.log(np.clip(chances[rows, y], 1e-300, None)).sum()
    right = int((scores.argmax(axis=1) == y).sum())
    chances[rows, y] -= 1.0
    return chances.T @ x / max(len(y), 1), float(loss), right


def train_epoch(rows: DataFrame, state: np.ndarray, steps: float, epoch: int,
                lr: float) -> tuple[np.ndarray, float, np.ndarray]:
    """One epoch of Adam over (features, y, training) rows. ``state`` stacks the head and its
    two moments after ``steps`` steps. Every task starts from it, takes a step per BATCH_ROWS training rows in a new
    order, and Spark averages the tasks' states by their number of rows.

    Returns the new state, its steps and, for validation and training rows, the summed loss, right
    predictions and rows. Validation rows are scored with the head that the epoch starts from.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head, first, second = state.copy()
        totals = np.zeros((2, 3))
        order = np.random.default_rng(epoch)
        step = steps
        for pdf in batches:
            for training, part in pdf.groupby("training"):
                x, y = np.stack(part["features"].to_numpy()).astype(np.float64), part["y"].to_numpy()
                if not training:
                    _, loss, right = softmax_gradient(x, y, state[0])
                    totals[0] += loss, right, len(y)
                    continue
                places = order.permutation(len(y))
                for start in range(0, len(y), BATCH_ROWS):
                    chosen = places[start:start + BATCH_ROWS]
                    gradient, loss, right = softmax_gradient(x[chosen], y[chosen], head)
                    totals[1] += loss, right, len(chosen)
                    step += 1
                    first = DECAY[0] * first + (1 - DECAY[0]) * gradient
                    second = DECAY[1] * second + (1 - DECAY[1]) * gradient ** 2
                    head = head - lr * (first / (1 - DECAY[0] ** step)) / (np.sqrt(second / (1 - DECAY[1] ** step)) + 1e-8)
        values = np.concatenate([np.append(np.stack([head, first, second]), step) * totals[1, 2], totals.ravel()])
        yield pd.DataFrame({"place": np.arange(len(values)), "value": values})

    sums = rows.mapInPandas(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    values = np.array([r["value"] for r in sums.orderBy("place").collect()])
    totals = values[-6:].reshape(2, 3)
    if not totals[1, 2]:
        return state, steps, totals
    mean = values[:-6] / totals[1, 2]
    return mean[:-1].reshape(state.shape), float(mean[-1]), totals


def train_softmax_adam(train: DataFrame, val: DataFrame, features: str, label: str, key: str, n_classes: int,
                       epochs: int = 25, lr: float = 0.001):
    """Mini-batch Adam on the cross-entropy from zero weights. Returns the history rows
    (epoch, phase, images, loss, accuracy) and the weights after each epoch (epoch 0 is the initial
    weights). Train metrics are running ones over the epoch, validation metrics those of the
    weights it ends with; they are taken in the next epoch's pass over the rows, and null without
    rows. The order of training depends on ``key``, which is unique, and on the training rows alone."""
    def tagged(df: DataFrame, training: bool) -> DataFrame:
        return df.select(F.col(key).alias("key"), F.col(features).alias("features"), F.col(label).alias("y"),
                         F.lit(training).alias("training"))

    # Enough rows in each task for many steps between two averages.
    tasks = min(max(train.count() // TASK_ROWS, 1), MOST_TASKS)
    rows = (tagged(train, True).unionByName(tagged(val, False)).repartition(tasks, "key")
            .sortWithinPartitions(F.desc("training"), "key").drop("key").persist())
    some = rows.select(F.size("features")).first()
    state, steps = np.zeros((3, n_classes, (some[0] if some else 0) + 1)), 0.0
    history, weights = [], [(0, state[0, :, :-1], state[0, :, -1])]

    def rates(total: np.ndarray) -> tuple[int, float | None, float | None]:
        loss, right, n = total
        return (int(n), float(loss / n), float(right / n)) if n else (0, None, None)

    for epoch in range(1, epochs + 2):
        state, steps, (validation, training) = train_epoch(rows, state, steps, epoch, lr)
        if epoch > 1:
            history.append((epoch - 1, "val", *rates(validation)))
        if epoch <= epochs:
            history.append((epoch, "train", *rates(training)))
            weights.append((epoch, state[0, :, :-1], state[0, :, -1]))
    rows.unpersist()
    return history, weights


def best_epoch(history: Sequence[tuple]) -> int:
    """The epoch with the best validation accuracy, the earliest on a tie; 0 (the
    initial weights) when accuracy never exceeds 0."""
    best, best_acc = 0, 0.0
    for epoch, phase, _, _, acc in sorted(history, key=lambda row: row[:2]):
        if phase == "val" and acc is not None and acc > best_acc:
            best, best_acc = epoch, acc
    return best
