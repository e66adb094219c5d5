"""The ``patch_linear`` forecaster: a small channel-shared patch model in NumPy.

Each channel's context (length ``C``, scaled) is centred on its own mean,
cut into patches of ``patch_length`` at ``stride``, embedded linearly into
``width`` features and mapped by a linear head to ``H`` steps; the forecast
is the context mean plus that correction. All channels share the weights.
With a zero head the model *is* the context-mean forecast, which is where
training starts, so training can only move away from that baseline when it
lowers the loss.

This is not a transformer. It keeps the reference trainer's data handling
(patching, MSE loss, AdamW, gradient clipping, early stopping) with a model
small enough to train inside a Spark task.

Weights are stored as a versioned little-endian blob::

    b"FCPL" | u8 version | u16 C | u16 H | u16 patch_length | u16 stride |
    u16 width | float32 parameters (E, e_bias, W, b)

A blob that does not carry this header (for example one written by another
trainer) decodes to ``None``; it is served with a zero correction, i.e. the
context-mean forecast, so it never yields non-finite values.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np

MAGIC = b"FCPL"
FORMAT_VERSION = 1
HEADER = struct.Struct("<4sBHHHHH")


@dataclass
class Config:
    context_length: int = 50
    prediction_length: int = 10
    patch_length: int = 5
    stride: int = 2
    width: int = 128
    batch_size: int = 8
    max_epochs: int = 2
    learning_rate: float = 1e-3
    weight_decay: float = 0.01
    grad_clip: float = 1.0
    patience: int = 2
    seed: int = 0

    @property
    def patches(self) -> int:
        return (self.context_length - self.patch_length) // self.stride + 1


@dataclass
class Params:
    config: Config
    E: np.ndarray          # (L, d)
    e_bias: np.ndarray     # (d,)
    W: np.ndarray          # (P * d, H)
    b: np.ndarray          # (H,)
    extra: dict = field(default_factory=dict)

    def arrays(self):
        return [self.E, self.e_bias, self.W, self.b]


def init_params(cfg: Config, rng: np.random.Generator) -> Params:
    L, d, P, H = cfg.patch_length, cfg.width, cfg.patches, cfg.prediction_length
    return Params(cfg,
                  rng.normal(0.0, 1.0 / np.sqrt(L), size=(L, d)).astype(np.float64),
                  np.zeros(d), np.zeros((P * d, H)), np.zeros(H))


def encode(p: Params) -> bytes:
    cfg = p.config
    head = HEADER.pack(MAGIC, FORMAT_VERSION, cfg.context_length, cfg.prediction_length,
                       cfg.patch_length, cfg.stride, cfg.width)
    body = np.concatenate([a.ravel() for a in p.arrays()]).astype("<f4").tobytes()
    return head + body


def decode(blob: bytes | None) -> Params | None:
    """Parameters of a blob in this format, or ``None`` when it is not one."""
    if blob is None or len(blob) < HEADER.size:
        return None
    magic, version, C, H, L, S, d = HEADER.unpack_from(blob, 0)
    if magic != MAGIC or version != FORMAT_VERSION or min(C, H, L, S, d) <= 0 or L > C:
        return None
    cfg = Config(context_length=C, prediction_length=H, patch_length=L, stride=S, width=d)
    P = cfg.patches
    sizes = [L * d, d, P * d * H, H]
    body = np.frombuffer(blob, dtype="<f4", offset=HEADER.size)
    if body.size != sum(sizes) or not np.all(np.isfinite(body)):
        return None
    parts, start = [], 0
    for n in sizes:
        parts.append(body[start:start + n].astype(np.float64))
        start += n
    return Params(cfg, parts[0].reshape(L, d), parts[1], parts[2].reshape(P * d, H), parts[3])


@lru_cache
def _fold(context_length: int, patch_length: int, stride: int, width: int) -> np.ndarray:
    """Matrix that adds up the weights of overlapping patches by context position, the bias in the last row.

    It includes a fixed 1/sqrt(fan-in) factor on the head input, which keeps early updates small.
    """
    patches = (context_length - patch_length) // stride + 1
    fold = np.zeros((context_length + 1, patch_length + 1, patches))
    for p in range(patches):
        for i in range(patch_length):
            fold[p * stride + i, i, p] = 1
    fold[-1, -1] = 1
    return fold.reshape(context_length + 1, -1) / np.sqrt(patches * width)


def _joined(p: Params):
    """Embedding with its bias as last row, (L + 1, d), and the head with the embedding first, (d, P * H)."""
    cfg = p.config
    head = p.W.reshape(cfg.patches, cfg.width, -1).transpose(1, 0, 2)
    return np.vstack([p.E, p.e_bias]), head.reshape(cfg.width, -1)


def correction_weights(p: Params) -> np.ndarray:
    """The whole model as one matrix (C + 1, H) for centred series that end in a one.

    Embedding and head are both linear, so this is the same function as embedding every patch
    into ``width`` features and applying the head, at a fraction of the arithmetic.
    """
    cfg = p.config
    embedding, head = _joined(p)
    out = _fold(cfg.context_length, cfg.patch_length, cfg.stride, cfg.width) @ (embedding @ head).reshape(-1, p.b.size)
    out[-1] += p.b
    return out


def predict(p: Params | None, context: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast (H, channels) from one context (C, channels) of scaled values.

    Missing values are replaced by the channel's context mean; a channel
    with no value at all gives NaN for every step.
    """
    x = np.asarray(context, dtype=np.float64)
    with np.errstate(all="ignore"):
        m = np.nanmean(np.where(np.isfinite(x), x, np.nan), axis=0)          # (channels,)
    filled = np.where(np.isfinite(x), x, m[None, :])
    out = np.repeat(m[None, :], horizon, axis=0)
    if p is not None and p.config.context_length == x.shape[0]:
        z = (filled - m[None, :]).T                                        # (channels, C)
        z = np.nan_to_num(z, nan=0.0)
        weights = correction_weights(p)
        corr = z @ weights[:-1] + weights[-1]                              # (channels, H')
        steps = min(horizon, corr.shape[1])
        out[:steps] = out[:steps] + corr[:, :steps].T
    return out


def _centre(ctx: np.ndarray, tgt: np.ndarray):
    """Per-sequence, per-channel centring: (B, C, ch), (B, H, ch) -> (B*ch, C + 1) ending in ones, (B*ch, H)."""
    n, length, channels = ctx.shape
    m = ctx.mean(axis=1, keepdims=True)
    z = np.ones((n, channels, length + 1), np.float32)
    z[:, :, :-1] = np.transpose(ctx - m, (0, 2, 1))
    y = np.transpose(tgt - m, (0, 2, 1)).astype(np.float32)
    return z.reshape(-1, length + 1), y.reshape(-1, tgt.shape[1])


class Trainer:
    """AdamW with global-norm gradient clipping for the parameters of one model.

    All parameters lie in one vector, in single precision like the stored weights. Every step works
    in the same few arrays, which stay in the processor's cache.
    """

    def __init__(self, params: Params):
        self.cfg = cfg = params.config
        arrays = [*_joined(params), params.b]
        self.flat = np.concatenate([a.ravel() for a in arrays]).astype(np.float32)
        self.g, self.m, self.v = (np.zeros_like(self.flat) for _ in range(3))
        self.t = 0
        ends = np.cumsum([a.size for a in arrays])
        views = lambda x: [x[end - a.size:end].reshape(a.shape) for a, end in zip(arrays, ends)]
        self.weights, self.grads = views(self.flat), views(self.g)
        self.fold = _fold(cfg.context_length, cfg.patch_length, cfg.stride, cfg.width).astype(np.float32)
        # Each column of the fold has one entry: its row is where that weight meets the context.
        self.place, self.factor = self.fold.argmax(axis=0), self.fold.max()

    def loss(self, z: np.ndarray, target: np.ndarray) -> float:
        """MSE of centred inputs against centred targets (N, H); the gradients go to ``grads``."""
        (embedding, head, b), (g_embedding, g_head, g_b) = self.weights, self.grads
        # With so few rows, products row by row take half the time of one matrix product.
        err = z @ (self.fold @ np.vecmat(embedding, head).reshape(-1, b.size))
        err += b
        err -= target
        flat = err.ravel()
        loss = float(flat @ flat) / err.size
        err *= 2.0 / err.size
        g = z.T @ err                                            # (C + 1, H)
        g_b[:] = g[-1]
        g *= self.factor
        g = g.take(self.place, axis=0).reshape(embedding.shape[0], -1)    # (L + 1, P * H)
        np.dot(embedding.T, g, out=g_head)
        np.matvec(head, g, out=g_embedding)
        return loss

    def step(self) -> None:
        """One update, which uses up the gradients.

        ``m`` and ``v`` hold the moments without their constant factors, to save passes.
        """
        cfg, g, m, v = self.cfg, self.g, self.m, self.v
        norm = float(np.sqrt(g @ g))
        if cfg.grad_clip and norm > cfg.grad_clip:
            g *= cfg.grad_clip / (norm + 1e-6)
        self.t += 1
        b1, b2, eps, lr = 0.9, 0.999, 1e-8, cfg.learning_rate
        m *= b1
        m += g
        v *= b2
        g *= g
        v += g
        spread = float(np.sqrt((1 - b2) / (1 - b2 ** self.t)))
        np.sqrt(v, out=g)
        g += eps / spread
        np.divide(m, g, out=g)
        g *= lr * (1 - b1) / (1 - b1 ** self.t) / spread
        self.flat *= 1.0 - lr * cfg.weight_decay
        self.flat -= g

    def store(self, params: Params) -> None:
        """Put the weights back into ``params``, as views of one vector."""
        cfg, (embedding, head, b) = self.cfg, self.weights
        head = head.reshape(cfg.width, cfg.patches, -1).transpose(1, 0, 2)
        flat = np.concatenate([embedding.ravel(), head.ravel(), b]).astype(np.float64)
        arrays, start = params.arrays(), 0
        for i, a in enumerate(arrays):
            arrays[i] = flat[start:start + a.size].reshape(a.shape)
            start += a.size
        params.E, params.e_bias, params.W, params.b = arrays


def sequences_from_rows(values: np.ndarray, span: int) -> np.ndarray:
    """All stride-1 windows of ``span`` rows: (n - span + 1, span, channels), a view."""
    n = values.shape[0]
    if n < span:
        return np.empty((0, span, values.shape[1]))
    return np.lib.stride_tricks.sliding_window_view(values, span, axis=0).transpose(0, 2, 1)


def _blocks(ctx: np.ndarray, tgt: np.ndarray, batch_size: int, order: np.ndarray | None = None):
    """Centred sequences, many batches at a time: one numpy call for all costs little more than for one."""
    size = 64 * batch_size
    by_channel = [np.transpose(x, (0, 2, 1)) for x in (ctx, tgt)]
    for start in range(0, ctx.shape[0], size):
        idx = slice(start, start + size) if order is None else order[start:start + size]
        yield _centre(*[np.transpose(x[idx], (0, 2, 1)) for x in by_channel])


def train_epoch(p: Params, ctx: np.ndarray, tgt: np.ndarray, rng: np.random.Generator):
    """One pass of mini-batch AdamW over (B, C, ch) / (B, H, ch); returns (sum of batch losses, batches)."""
    trainer = Trainer(p)
    rows = p.config.batch_size * ctx.shape[2]
    total, batches = 0.0, 0
    for z, y in _blocks(ctx, tgt, p.config.batch_size, rng.permutation(ctx.shape[0])):
        for start in range(0, len(z), rows):
            loss = trainer.loss(z[start:start + rows], y[start:start + rows])
            batches += 1
            if not np.isfinite(loss):
                continue
            total += loss
            trainer.step()
    trainer.store(p)
    return total, batches


def _batch_means(err: np.ndarray, rows: int):
    """Sum of the mean squares of every ``rows`` rows, and the number of such batches."""
    starts = np.arange(0, len(err), rows)
    sums = np.add.reduceat(np.einsum("ij,ij->i", err, err, dtype=np.float64), starts)
    return float((sums / np.diff(starts, append=len(err))).sum()) / err.shape[1], len(starts)


def evaluate(p: Params, ctx: np.ndarray, tgt: np.ndarray, batch_size: int):
    """Sum of batch-mean MSE over batches in order, and the number of batches."""
    weights = correction_weights(p).astype(np.float32)
    found = [_batch_means(z @ weights - y, batch_size * ctx.shape[2]) for z, y in _blocks(ctx, tgt, batch_size)]
    return sum(total for total, _ in found), sum(n for _, n in found)


def baseline_mse(ctx: np.ndarray, tgt: np.ndarray, batch_size: int):
    """Same measure for the context-mean forecast (a zero correction)."""
    found = [_batch_means(y, batch_size * ctx.shape[2]) for _, y in _blocks(ctx, tgt, batch_size)]
    return sum(total for total, _ in found), sum(n for _, n in found)
