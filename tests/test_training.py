"""patch_linear training: learning, determinism, weight format and the fleet job."""

import math

import numpy as np
from fleetcast.operators import patch_linear
from fleetcast.operators.series import number_rows


def _signal(i, phase=0.0):
    # A learnable series: sine plus ramp, made up for the test.
    return tuple(0.5 + 0.4 * math.sin(i / 4.0 + phase + k) + 0.001 * i for k in range(6))


def test_weights_round_trip_and_foreign_blobs():
    cfg = patch_linear.Config(width=8)
    p = patch_linear.init_params(cfg, np.random.default_rng(0))
    p.W[:] = 0.25
    q = patch_linear.decode(patch_linear.encode(p))
    assert q is not None and np.allclose(q.W, 0.25) and q.config.width == 8
    assert patch_linear.decode(b"\x00" * 100) is None
    ctx = np.random.default_rng(1).random((50, 6))
    assert np.allclose(patch_linear.predict(None, ctx, 10), ctx.mean(axis=0)[None, :].repeat(10, 0))


def test_kernel_beats_context_mean_on_learnable_signal():
    values = np.array([_signal(i) for i in range(600)])
    seqs = patch_linear.sequences_from_rows(values, 60)
    ctx, tgt = seqs[:, :50], seqs[:, 50:]
    cut = int(len(ctx) * 0.8)
    cfg = patch_linear.Config(width=16)
    p = patch_linear.init_params(cfg, np.random.default_rng(0))
    rng = np.random.default_rng(0)
    for _ in range(8):
        patch_linear.train_epoch(p, ctx[:cut], tgt[:cut], rng)
    model = patch_linear.evaluate(p, ctx[cut:], tgt[cut:], 8)
    base = patch_linear.baseline_mse(ctx[cut:], tgt[cut:], 8)
    assert model[0] / model[1] < 0.5 * base[0] / base[1]


def test_training_updates_all_weights_in_one_array():
    cfg = patch_linear.Config()
    p = patch_linear.init_params(cfg, np.random.default_rng(1))
    windows = patch_linear.sequences_from_rows(np.random.default_rng(2).random((80, 6)), 60)
    patch_linear.train_epoch(p, windows[:, :50], windows[:, 50:], np.random.default_rng(3))
    assert p.W.any() and len({id(a.base) for a in p.arrays()}) == 1


def test_training_step_works_in_single_precision_with_exact_gradients():
    cfg = patch_linear.Config(width=4)
    rng = np.random.default_rng(1)
    p = patch_linear.init_params(cfg, rng)
    p.W[:], p.e_bias[:] = rng.normal(size=p.W.shape), rng.normal(size=p.e_bias.shape)
    trainer = patch_linear.Trainer(p)
    assert {a.dtype for a in (trainer.flat, trainer.g, trainer.m, trainer.v)} == {np.dtype(np.float32)}
    z, y = patch_linear._centre(rng.random((8, 50, 6)), rng.random((8, 10, 6)))
    trainer.loss(z, y)
    found = trainer.g.astype(float)
    # The same slopes from small changes of single weights: embedding, its bias, head and last bias.
    for i in (0, 21, 30, 500, trainer.flat.size - 1):
        there = []
        for change in (0.01, -0.01):
            trainer.flat[i] += np.float32(change)
            there.append(trainer.loss(z, y))
            trainer.flat[i] -= np.float32(change)
        assert math.isclose((there[0] - there[1]) / 0.02, found[i], rel_tol=0.02, abs_tol=1e-4)


def test_training_step_is_adamw_in_four_arrays():
    cfg = patch_linear.Config(width=4, grad_clip=0.5)
    rng = np.random.default_rng(1)
    trainer = patch_linear.Trainer(patch_linear.init_params(cfg, rng))
    size = trainer.flat.size
    assert sum(isinstance(a, np.ndarray) and a.size == size for a in vars(trainer).values()) == 4
    weights, m, v = trainer.flat.astype(float), np.zeros(size), np.zeros(size)
    for t in range(1, 21):
        slopes = rng.normal(scale=0.1 * (t % 3), size=size)
        trainer.g[:] = slopes
        trainer.step()
        slopes *= min(1.0, cfg.grad_clip / (np.linalg.norm(slopes) + 1e-6))
        m, v = 0.9 * m + 0.1 * slopes, 0.999 * v + 0.001 * slopes ** 2
        weights *= 1 - cfg.learning_rate * cfg.weight_decay
        weights -= cfg.learning_rate * m / (1 - 0.9 ** t) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    assert np.allclose(trainer.flat, weights, rtol=0, atol=1e-5)


def test_losses_are_means_of_batch_means():
    cfg = patch_linear.Config(width=4)
    rng = np.random.default_rng(1)
    p = patch_linear.init_params(cfg, rng)
    p.W[:] = rng.normal(size=p.W.shape)
    ctx, tgt = rng.random((1029, 50, 6)), rng.random((1029, 10, 6))
    for found, model in ((patch_linear.evaluate(p, ctx, tgt, 8), p), (patch_linear.baseline_mse(ctx, tgt, 8), None)):
        square = np.array([np.mean((patch_linear.predict(model, c, 10) - t) ** 2) for c, t in zip(ctx, tgt)])
        batches = [square[i:i + 8].mean() for i in range(0, len(square), 8)]
        assert found[1] == len(batches) and math.isclose(found[0], sum(batches), rel_tol=1e-5)
