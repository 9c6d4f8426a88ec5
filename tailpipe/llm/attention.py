"""A small causal self-attention model of tokens, trained and applied in numpy.

A text is scored in windows of WINDOW tokens that overlap by half: the second half of each is
predicted, from all that comes before in the window, so every token is predicted once and has at
least half a window of context where the text has as much.  In training, windows do not overlap and all
of their tokens are predicted.  A prediction has two steps, first one of GROUP groups and then one
of the GROUP tokens in it, each from the same hidden state.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import prod

import numpy as np

WINDOW = 32
WIDTH = 32
#: Groups of tokens, and tokens in each.
GROUP = 32
TOKENS = GROUP * GROUP
#: Tokens predicted at once.
BATCH_TOKENS = 4096
LEARNING_RATE = 0.01
#: Stands for the places before the beginning of a text.
NOTHING = TOKENS

SCALE = np.float32(WIDTH**-0.5)
#: A token sees those before it and itself.
MASK = np.where(np.tri(WINDOW, dtype=bool), 0, -1e9).astype(np.float32)
SHAPES = {
    "token": (TOKENS + 1, WIDTH), "place": (WINDOW, WIDTH),
    "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, WIDTH),
    "group": (WIDTH, GROUP), "group_bias": (GROUP,), "member": (GROUP, WIDTH, GROUP), "member_bias": (GROUP, GROUP),
}

Model = dict[str, np.ndarray]


def keep_memory() -> None:
    """Lets this process use the memory of freed arrays again, instead of returning it to the system after every batch.

    The C library keeps about twice as much free memory as the largest array that it has released so far.
    """
    np.empty(16 << 20, np.uint8)


def new_model(shares: np.ndarray, seed: int = 11) -> Model:
    """An untrained model that gives every token its share, whatever comes before."""
    rng = np.random.default_rng(seed)
    model = {name: rng.normal(0, WIDTH**-0.5, shape).astype(np.float32) for name, shape in SHAPES.items()}
    shares = shares.reshape(GROUP, GROUP)
    for name in ("group", "member"):
        model[name][:] = 0
    model["group_bias"], model["member_bias"] = np.log(shares.sum(1)).astype(np.float32), np.log(shares).astype(np.float32)
    return model


def pack(model: Model) -> np.ndarray:
    return np.concatenate([model[name].ravel() for name in SHAPES])


def unpack(values: np.ndarray) -> Model:
    values, ends = np.asarray(values, np.float32), [0, *accumulate(map(prod, SHAPES.values()))]
    return {name: values[a:b].reshape(shape).copy() for (name, shape), a, b in zip(SHAPES.items(), ends, ends[1:])}


def batches(tokens: np.ndarray, bounds: np.ndarray, step: int, part: int = 0, parts: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(read, places): the tokens that windows read, and the ``step`` places that they predict, -1 beyond the end of the text.

    Text i is tokens[bounds[i]:bounds[i + 1]].  Its first token is predicted from what ended the text
    before, and nothing else.  Every window comes once over all ``parts``.
    """
    counts = -(-np.diff(bounds) // step)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begins, ends = np.repeat(bounds[:-1], counts) + within * step, np.repeat(bounds[1:], counts)
    # what a window reads lags one behind what it predicts
    before = WINDOW - step
    nothing = np.full(WINDOW, NOTHING, tokens.dtype)
    padded = np.concatenate([nothing[:before], tokens[-1:], tokens, nothing[:step]])
    chosen = np.arange(part, len(begins), parts)
    at_once = BATCH_TOKENS // step
    for at in range(0, len(chosen), at_once):
        some = chosen[at : at + at_once]
        read = padded[begins[some, None] + np.arange(WINDOW)]
        read[within[some] == 0, :before] = NOTHING
        places = begins[some, None] + np.arange(step)
        yield read, np.where(places < ends[some, None], places, -1)


def exponentials(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray | float]:
    """Exponentials of the scores, their sums along the last axis, and what was subtracted from the scores before.

    Nothing is, unless the sums would leave the range of 32 bits.
    """
    def summed(powers: np.ndarray) -> np.ndarray:
        # one product for all rows is much faster than one for each matrix
        return (powers.reshape(-1, powers.shape[-1]) @ np.ones(powers.shape[-1], powers.dtype)).reshape(*powers.shape[:-1], 1)

    with np.errstate(over="ignore"):
        powers = np.exp(scores)
        total = summed(powers)
    if total.size and 1e-30 < total.min() and total.max() < 1e30:
        return powers, total, 0.0
    most = scores.max(-1, keepdims=True)
    powers = np.exp(scores - most)
    return powers, summed(powers), most


def turned(a: np.ndarray) -> np.ndarray:
    """Every matrix transposed and laid out anew, which makes products of many small ones much faster."""
    return np.ascontiguousarray(a.swapaxes(-1, -2))


def forward(model: Model, read: np.ndarray, step: int) -> tuple[np.ndarray, ...]:
    """What windows see and make of it, the hidden states of their last ``step`` places at the end.

    Matrices that apply one after the other are multiplied with each other first: query with key, and value with out.
    """
    x = model["token"].take(read, 0)
    x += model["place"]
    last, across = x[:, -step:], turned(x)
    query = last @ (model["query"] @ model["key"].T * SCALE)
    scores = query @ across
    scores += MASK[-step:]
    seen, total, _ = exponentials(scores)
    seen /= total
    mixed = seen @ x
    hidden = mixed @ (model["value"] @ model["out"])
    hidden += last
    return x, last, across, query, seen, mixed, hidden


def members(wanted: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that puts tokens of a group side by side, and where each group is in it."""
    group = (wanted // GROUP).astype(np.int16)
    order = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group, minlength=GROUP)).tolist()
    return order, [(g, slice(a, b)) for g, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]


def predictors(model: Model) -> np.ndarray:
    """For every group a matrix that scores all groups and then its own tokens, with the biases as a last row."""
    groups = np.vstack([model["group"], model["group_bias"]])
    members = np.concatenate([model["member"], model["member_bias"][:, None]], 1)
    return np.concatenate([np.broadcast_to(groups, members.shape), members], 2)


def scores_of(predict: np.ndarray, hidden: np.ndarray, chosen: np.ndarray, groups: list[tuple[int, slice]]) -> tuple[np.ndarray, np.ndarray]:
    """The chosen hidden states with a one at the end of each, and their scores of groups and of tokens in their group."""
    state = np.ones((len(chosen), WIDTH + 1), hidden.dtype)
    state[:, :WIDTH] = hidden.reshape(-1, WIDTH).take(chosen, 0)
    scores = np.empty((len(chosen), 2 * GROUP), hidden.dtype)
    for g, rows in groups:
        np.matmul(state[rows], predict[g], out=scores[rows])
    return state, scores.reshape(-1, 2, GROUP)


def places_of(wanted: np.ndarray) -> np.ndarray:
    """Where the scores of each wanted token's group and of itself are among all scores of its batch."""
    group, member = np.divmod(wanted, GROUP)
    row = np.arange(0, 2 * GROUP * len(wanted), 2 * GROUP)
    return np.stack([row + group, row + (member + GROUP)])


def log_probabilities(model: Model, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log of the probability of every token, given those before it in its text."""
    out, predict = np.zeros(len(tokens), np.float32), predictors(model)
    for read, places in batches(tokens, bounds, WINDOW // 2):
        inside = np.flatnonzero(places.ravel() >= 0)
        order, groups = members(tokens[places.ravel()[inside]])
        inside = inside[order]
        places = places.ravel()[inside]
        _, scores = scores_of(predict, forward(model, read, WINDOW // 2)[-1], inside, groups)
        _, total, less = exponentials(scores)
        out[places] = scores.take(places_of(tokens[places])).sum(0) - (np.log(total) + less).sum((1, 2))
    return out


def gradients(model: Model, read: np.ndarray, places: np.ndarray, tokens: np.ndarray) -> Model:
    """Gradient of the mean negative log probability of the tokens at ``places``."""
    x, last, across, query, seen, mixed, hidden = forward(model, read, places.shape[1])
    flat, inside = lambda a: a.reshape(-1, a.shape[-1]), np.flatnonzero(places.ravel() >= 0)
    wanted = tokens[places.ravel()[inside]]
    order, groups = members(wanted)
    inside, wanted = inside[order], wanted[order]
    predict, each = predictors(model), np.float32(1 / len(wanted))
    state, scores = scores_of(predict, hidden, inside, groups)
    missed, total, _ = exponentials(scores)
    missed *= each / total
    missed.ravel()[places_of(wanted)] -= each
    missed = missed.reshape(-1, 2 * GROUP)
    by_predict, d_state, back = np.zeros_like(predict), np.empty((len(wanted), WIDTH), state.dtype), turned(predict[:, :WIDTH])
    for g, some in groups:
        np.matmul(state[some].T, missed[some], out=by_predict[g])
        np.matmul(missed[some], back[g], out=d_state[some])
    by_group, by_member = by_predict[..., :GROUP].sum(0), by_predict[..., GROUP:]
    out = {"group": by_group[:-1], "group_bias": by_group[-1], "member": by_member[:, :-1], "member_bias": by_member[:, -1]}
    d_last = np.zeros_like(hidden)
    flat(d_last)[inside] = d_state

    by_out = flat(mixed).T @ flat(d_last)
    out |= {"value": by_out @ model["out"].T, "out": model["value"].T @ by_out}
    d_mixed = d_last @ turned(model["value"] @ model["out"])
    d_scores = d_mixed @ across
    # the sum over all that is seen, without adding it up again
    d_scores -= np.einsum("wpd,wpd->wp", d_mixed, mixed)[..., None]
    d_scores *= seen
    d_query = d_scores @ x
    by_query = flat(last).T @ flat(d_query) * SCALE
    out |= {"query": by_query @ model["key"], "key": by_query.T @ model["query"]}
    d_x = seen.swapaxes(-1, -2) @ d_mixed
    d_x += d_scores.swapaxes(-1, -2) @ query
    d_last += d_query @ turned(model["query"] @ model["key"].T * SCALE)
    d_x[:, -places.shape[1]:] += d_last
    out["place"] = d_x.sum(0)
    # two numbers are added at a time, as the parts of a complex one
    pairs, half = np.result_type(d_x, np.complex64), WIDTH // 2
    out["token"] = np.zeros_like(model["token"])
    np.add.at(out["token"].view(pairs).ravel(), (read[..., None].astype(np.intp) * half + np.arange(half)).ravel(), d_x.view(pairs).ravel())
    return out


class Trainer:
    """Improves a model by Adam, a batch of windows at a time."""

    def __init__(self, model: Model, rate: float = LEARNING_RATE):
        self.model, self.rate, self.steps = model, rate, 0
        self.mean, self.spread = (np.zeros_like(pack(model)) for _ in range(2))

    def learn(self, tokens: np.ndarray, bounds: np.ndarray, part: int = 0, parts: int = 1) -> None:
        """Goes once through one of ``parts`` equal parts of the windows of some texts."""
        for read, places in batches(tokens, bounds, WINDOW, part, parts):
            self.steps += 1
            rate = np.float32(self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps))
            slopes = pack(gradients(self.model, read, places, tokens))
            self.mean += np.float32(0.1) * (slopes - self.mean)
            slopes *= slopes
            self.spread += np.float32(0.01) * (slopes - self.spread)
            for name, change in unpack(rate * self.mean / (np.sqrt(self.spread) + np.float32(1e-8))).items():
                self.model[name] -= change
