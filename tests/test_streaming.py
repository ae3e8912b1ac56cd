"""Streams equal the same updates applied in batch, also after a restart."""

# Every patient, code, record and text line below is made up for these tests; malformed lines are malformed on purpose.

import tempfile

import numpy as np

from carelens.operators import clustering as cl


def points(spark, n=23, seed=2):
    rng = np.random.default_rng(seed)
    x = np.vstack([rng.normal(c, 0.3, size=(n, 2)) for c in (0, 3, 6)])
    rows = [(f"p{i:03d}", [float(a), float(b)]) for i, (a, b) in enumerate(x)]
    return spark.createDataFrame(rows, "patient_id string, projection array<double>"), rows


def batch_replay(rows, batch_size, k=3, decay=1.0):
    rows = sorted(rows)
    centres = np.array([r[1] for r in rows[:k]], dtype=float)
    weights = np.full(k, 0.5)
    for start in range(0, len(rows), batch_size):
        x = np.array([r[1] for r in rows[start:start + batch_size]])
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        sums = np.array([x[a == j].sum(0) if (a == j).any() else np.zeros(2) for j in range(k)])
        counts = np.bincount(a, minlength=k).astype(float)
        centres, weights = cl.streaming_update(centres, weights, sums, counts, decay)
    return centres


def replayed_profiles(points, batch_size, half_life=300):
    """Yearly profiles in NumPy, batch by batch: rows of (batch, cluster, last year, points, weight, place)."""
    points = sorted(points)
    centres, weights, out = np.outer([0.0, 1.0, -1.0], np.ones(3)), np.full(3, 0.5), []
    for number, start in enumerate(range(0, len(points), batch_size)):
        batch = points[start:start + batch_size]
        x = np.array([p for _, _, p in batch])
        nearest = ((x[:, None] - centres) ** 2).sum(-1).argmin(1)
        weights = weights * 0.5 ** (len(batch) / half_life)
        for c in range(3):
            own = x[nearest == c]
            if len(own):
                centres[c] = (centres[c] * weights[c] + own.sum(0)) / (weights[c] + len(own))
                weights[c] += len(own)
        light, heavy = weights.argmin(), weights.argmax()
        if weights[light] < 1e-8 * weights[heavy]:
            weights[[light, heavy]] = weights[[light, heavy]].sum() / 2
            centres[light], centres[heavy] = centres[heavy] - 0.01, centres[heavy] + 0.01
        out += [(number, c, batch[-1][0], int((nearest == c).sum()), weights[c], *centres[c]) for c in range(3)]
    return out


def test_care_profiles_forget_and_replace_dead_groups(spark, small_dir, tmp_path):
    from carelens.plans.common import event_tables
    from carelens.plans.streams import care_profile_drift, yearly_profiles
    points = [(r.year, r.patient_id, r.profile) for r in yearly_profiles(event_tables(spark, small_dir)[0]).collect()]
    got = sorted(map(tuple, care_profile_drift(spark, small_dir, 40, str(tmp_path / "a"), half_life=5).collect()))
    want = replayed_profiles(points, 40, half_life=5)
    assert any(a[4] == b[4] for a, b in zip(want, want[1:]) if a[0] == b[0])  # two groups share a weight: one was replaced
    assert len(got) == len(want) and np.allclose(got, want, atol=1e-9)
    again = care_profile_drift(spark, small_dir, 40, str(tmp_path / "a"), half_life=5)  # every batch is already committed
    assert sorted(map(tuple, again.collect())) == got


def test_a_dying_centre_takes_half_of_the_heaviest():
    centres, weights = cl.split_dying(np.array([[0.0, 0.0], [5.0, 6.0], [1.0, 1.0]]), np.array([1e-9, 8.0, 1.0]))
    assert np.allclose(centres, [[4.99, 5.99], [5.01, 6.01], [1, 1]]) and np.allclose(weights, [4, 4, 1])
    same = np.array([[0.0], [1.0]]), np.array([1e-3, 2.0])
    assert all(a is b for a, b in zip(cl.split_dying(*same), same))
