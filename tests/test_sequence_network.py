"""The recurrent network: gradients, ragged input, and what it learns."""

import numpy as np

from carelens.operators.models import batch_score
from carelens.operators.sequence_network import VisitNetwork, train_network


def sample_sequences(n, seed=3, width=12):
    rng = np.random.default_rng(seed)
    return [[sorted(set(rng.integers(0, width, rng.integers(1, 5)).tolist())) for _ in range(rng.integers(1, 6))] for _ in range(n)]


def test_gradient_equals_differences():
    network = VisitNetwork(12, units=4, cells=5, layers=2, classes=3)
    weights = network.initial(1) * 2
    sequences, labels = sample_sequences(7), np.array([0, 1, 2, 0, 1, 2, 0])

    def loss(w):
        return -np.log(network.run(w, sequences)[0][np.arange(7), labels]).sum()

    grad = network.run(weights, sequences, labels)[1]
    for i in np.random.default_rng(2).choice(network.size, 60, replace=False):
        step = np.zeros(network.size)
        step[i] = 1e-5
        assert abs((loss(weights + step) - loss(weights - step)) / 2e-5 - grad[i]) < 1e-6


def plain_forward(network, weights, sequence):
    """One sequence, visit by visit, straight from the definition of the layers."""
    embed, bias, *recurrent, out, out_bias = network.parts(weights)
    xs = [np.maximum(embed[codes].sum(0) + bias, 0) for codes in sequence]
    for w, b in zip(recurrent[::2], recurrent[1::2]):
        h, c, hs = np.zeros(network.cells), np.zeros(network.cells), []
        for x in xs:
            keep, write, show, new = np.split(np.append(x, h) @ w + b, 4)
            c = c / (1 + np.exp(-keep)) + np.tanh(new) / (1 + np.exp(-write))
            h = np.tanh(c) / (1 + np.exp(-show))
            hs.append(h)
        xs = hs
    z = np.exp(xs[-1] @ out + out_bias)
    return z / z.sum()


def test_ragged_rows_equal_a_direct_forward_pass(spark):
    network = VisitNetwork(12)
    weights = network.initial(4) * 3
    sequences = sample_sequences(40)
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(sequences + sequences[:5])], "id long, visits array<array<int>>").repartition(3)
    got = {r.id: r for r in batch_score(rows, lambda x: network.score(weights, x), "visits", "id").collect()}
    for i, s in enumerate(sequences):
        want = plain_forward(network, weights, s)
        assert np.allclose(got[i].probabilities, want, atol=1e-12) and got[i].prediction == want.argmax()
    assert all(got[i].probabilities == got[40 + i].probabilities for i in range(5))


def test_learns_which_visit_came_last(spark):
    """Made-up patients: the label depends on the order of two visits, which counts alone can't tell."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(500):
        label = int(rng.integers(2))
        visits = [[0, 3], [1, 4]] if label else [[1, 3], [0, 4]]
        rows.append((i, "validation" if i % 5 == 0 else "train", label, [[2]] * int(rng.integers(0, 3)) + visits))
    table = spark.createDataFrame(rows, "patient_id long, split string, label int, visits array<array<int>>")
    weights, curve = train_network(table, VisitNetwork(5))
    best = [r for r in curve if r[4] and r[1] == "validation"]
    assert len(curve) == 20 and len(best) == 1 and best[0][3] > 95
    assert best[0][0] == min(r[0] for r in curve if r[1] == "validation" and r[3] == best[0][3])
    assert all(r[3] <= best[0][3] for r in curve if r[1] == "validation")
