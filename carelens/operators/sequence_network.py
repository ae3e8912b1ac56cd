"""A recurrent network over visit sequences, trained and applied inside Spark tasks.

Each visit is a set of diagnosis categories. A ReLU layer reads one visit, LSTM layers carry what came before,
and the outputs of the last visit give class probabilities. In every training pass each task starts from the
same weights and learns from its own patients in small batches; the tasks' weights and step sizes are then
averaged. Only values of the network's size reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import draw
from carelens.functions.ordering import spread_for_iteration
from carelens.functions.sums import task_sum

PASSES = 10
BATCH = 32
RATE = 0.002
SEED = 6250
#: Patients that one task learns from; more tasks learn side by side when there are more.
TASK_PATIENTS = 20_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class VisitNetwork:
    """The network's shape. Its weights are one flat vector, so that they can be averaged and saved as such."""

    def __init__(self, width: int, units: int = 32, cells: int = 64, layers: int = 3, classes: int = 2):
        self.width, self.units, self.cells, self.layers, self.classes = width, units, cells, layers, classes
        inputs = [units, *[cells] * (layers - 1)]
        self.shapes = [(width, units), (units,), *(s for n in inputs for s in ((n + cells, 4 * cells), (4 * cells,))),
                       (cells, classes), (classes,)]
        self.size = sum(int(np.prod(s)) for s in self.shapes)

    def initial(self, seed: int = SEED) -> np.ndarray:
        rng = np.random.default_rng(seed)
        parts = [rng.uniform(-1, 1, s) / np.sqrt(max(s[0], 1) if i else 16) if len(s) == 2 else np.zeros(s) for i, s in enumerate(self.shapes)]
        return np.concatenate([p.ravel() for p in parts])

    def parts(self, weights: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([int(np.prod(s)) for s in self.shapes])
        return [w.reshape(s) for w, s in zip(np.split(weights, ends[:-1]), self.shapes)]

    def run(self, weights: np.ndarray, sequences: list, labels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Class probabilities of sequences of code lists and, with labels, the gradient of the summed cross-entropy.

        Shorter sequences start later, so all end together; the state stays 0 until a sequence has begun.
        """
        embed, bias, *recurrent, out, out_bias = self.parts(weights)
        n, steps = len(sequences), max(map(len, sequences), default=0)
        visit = np.repeat([(steps - len(s) + t) * n + i for i, s in enumerate(sequences) for t in range(len(s))],
                          [len(v) for s in sequences for v in s]).astype(np.int64)
        codes = np.array([c for s in sequences for v in s for c in v], np.int64)
        begun = np.arange(steps)[:, None] >= steps - np.array([len(s) for s in sequences])
        raw = np.zeros((steps * n, self.units))
        np.add.at(raw, visit, embed[codes])
        x = np.maximum(raw + bias, 0).reshape(steps, n, self.units)
        tape = []
        for w, b in zip(recurrent[::2], recurrent[1::2]):
            x, states = self._forward(x, begun, w, b)
            tape.append(states)
        last = x[-1] if steps else np.zeros((n, self.cells))
        z = last @ out + out_bias
        z = np.exp(z - z.max(1, keepdims=True))
        probabilities = z / z.sum(1, keepdims=True)
        if labels is None:
            return probabilities, None

        slope = probabilities.copy()
        slope[np.arange(n), labels] -= 1
        grads = [last.T @ slope, slope.sum(0)]
        dx = np.zeros((steps, n, self.cells))
        dx[-1:] = slope @ out.T
        for states, w in zip(reversed(tape), recurrent[-2::-2]):
            dx, dw, db = self._backward(dx, states, begun, w)
            grads = [dw, db, *grads]
        dx = dx.reshape(steps * n, self.units) * (raw + bias > 0)
        d_embed = np.zeros_like(embed)
        np.add.at(d_embed, codes, dx[visit])
        return probabilities, np.concatenate([g.ravel() for g in [d_embed, dx.sum(0), *grads]])

    def _forward(self, x: np.ndarray, begun: np.ndarray, w: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
        h = c = np.zeros((x.shape[1], self.cells))
        out, states = np.zeros((*x.shape[:2], self.cells)), []
        for t in range(len(x)):
            joined = np.hstack([x[t], h])
            z = joined @ w + b
            gates, new = _sigmoid(z[:, :3 * self.cells]), np.tanh(z[:, 3 * self.cells:])
            keep, write, show = np.split(gates, 3, axis=1)
            before, c = c, (keep * c + write * new) * begun[t][:, None]
            squashed = np.tanh(c)
            h = out[t] = show * squashed
            states.append((joined, keep, write, show, new, before, squashed))
        return out, states

    def _backward(self, dout: np.ndarray, states: list, begun: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = len(w) - self.cells
        dx, dw, db = np.zeros((*dout.shape[:2], inputs)), np.zeros_like(w), np.zeros(w.shape[1])
        dh = dc = np.zeros((dout.shape[1], self.cells))
        for t in reversed(range(len(dout))):
            joined, keep, write, show, new, before, squashed = states[t]
            dh = dh + dout[t]
            dc = (dc + dh * show * (1 - squashed * squashed)) * begun[t][:, None]
            dz = np.hstack([dc * before * keep * (1 - keep), dc * new * write * (1 - write),
                            dh * squashed * show * (1 - show), dc * write * (1 - new * new)])
            dw += joined.T @ dz
            db += dz.sum(0)
            back = dz @ w.T
            dx[t], dh, dc = back[:, :inputs], back[:, inputs:], dc * keep
        return dx, dw, db

    def score(self, weights: np.ndarray, sequences: list) -> np.ndarray:
        """Class probabilities, each sequence by itself, so that the others can't change its last digits."""
        return np.concatenate([self.run(weights, [s])[0] for s in sequences]) if len(sequences) else np.zeros((0, self.classes))


def _learn(network: VisitNetwork, state: np.ndarray, batches: Iterator[tuple[list, np.ndarray]]) -> np.ndarray:
    """Adam steps over batches; the state holds the weights, both moments and the number of steps."""
    weights, first, second = state[:-1].reshape(3, -1).copy()
    steps = state[-1]
    for sequences, labels in batches:
        grad = network.run(weights, sequences, labels)[1] / len(labels)
        steps += 1
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad * grad
        weights = weights - RATE * (first / (1 - 0.9 ** steps)) / (np.sqrt(second / (1 - 0.999 ** steps)) + 1e-8)
    return np.concatenate([weights, first, second, [steps]])


def _pieces(batch: pa.RecordBatch, size: int) -> Iterator[tuple[list, np.ndarray]]:
    for start in range(0, len(batch), size):
        part = batch.slice(start, size)
        yield part.column("visits").to_pylist(), part.column("label").to_numpy()


def _one_pass(train: DataFrame, network: VisitNetwork, state: np.ndarray, tasks: int) -> np.ndarray:
    """Every task learns from its patients, starting from `state`; returns the mean state, weighted by patients."""
    shared = train.sparkSession.sparkContext.broadcast(state)

    def run(batches):
        own, patients = shared.value, 0
        for batch in batches:
            own, patients = _learn(network, own, _pieces(batch, BATCH)), patients + len(batch)
        return np.append(own, 1) * patients

    learned = task_sum(train.select("visits", "label"), run, tasks)
    shared.unpersist()
    return learned[:-1] / learned[-1]


def loss_and_accuracy(rows: DataFrame, network: VisitNetwork, weights: np.ndarray) -> dict[str, tuple[float, float]]:
    """Mean cross-entropy and accuracy in percent of the patients of every split."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in batches:
            for (sequences, labels), start in zip(_pieces(batch, 256), range(0, len(batch), 256)):
                p = network.run(shared.value, sequences)[0]
                own = p[np.arange(len(labels)), labels]
                yield pa.RecordBatch.from_arrays([batch.column("split").slice(start, 256), pa.array(-np.log(np.maximum(own, 1e-15))),
                                                  pa.array(100.0 * (p.argmax(1) == labels))], ["split", "loss", "accuracy"])

    scored = rows.select("split", "visits", "label").mapInArrow(run, "split string, loss double, accuracy double")
    found = scored.groupBy("split").agg(F.avg("loss").alias("loss"), F.avg("accuracy").alias("accuracy")).collect()
    shared.unpersist()
    return {r.split: (r.loss, r.accuracy) for r in found}


def train_network(sequences: DataFrame, network: VisitNetwork, passes: int = PASSES, seed: int = SEED) -> tuple[np.ndarray, list[tuple]]:
    """Learn from the patients of split 'train' and keep the weights that do best on split 'validation'.

    `sequences` has patient_id, split, label and visits. Returns the weights after the earliest pass with the highest
    validation accuracy (the last pass without validation patients), and a row (pass, split, loss, accuracy,
    is_best) per pass and split.
    """
    known = spread_for_iteration(sequences.where(F.col("split").isin("train", "validation")).select("split", "label", "visits", "patient_id"))
    train = known.where(F.col("split") == "train")
    tasks = -(-train.count() // TASK_PATIENTS)
    state = np.concatenate([network.initial(seed), np.zeros(2 * network.size + 1)])
    best, kept, curve = -1.0, state[:network.size], []
    if tasks:
        # dealt by patient, in an order of its own, so that every run learns alike
        dealt = train.repartition(tasks, "patient_id").sortWithinPartitions(draw(seed, F.col("patient_id")), "patient_id").persist()
        for number in range(1, passes + 1):
            state = _one_pass(dealt, network, state, tasks)
            weights = state[:network.size]
            found = loss_and_accuracy(known, network, weights)
            curve += [(number, split, *values) for split, values in sorted(found.items())]
            accuracy = found.get("validation", (0.0, float(number)))[1]
            if accuracy > best:
                best, kept, best_pass = accuracy, weights, number
        dealt.unpersist()
        curve = [(*row, row[0] == best_pass) for row in curve]
    known.unpersist()
    return kept, curve
