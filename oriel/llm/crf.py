"""A two-label linear-chain conditional random field over the lines of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Lines whose features are held at a time: they take far more memory than the text.
BLOCK_LINES = 8192
# Long texts are followed in runs of this many lines side by side.
RUN_LINES = 512

# Byte classes: letters by case, digits, white space, sentence marks, shouting,
# quotes and hyphens, brackets, markup, other signs, bytes of non-ASCII letters.
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\v\f\r", ".,;:", "!?",
            "'\"-`", "()[]{}", "|<>/\\_=~^@", "#$%&*+"]
KINDS = len(_CLASSES) + 2
_KIND = np.full(256, KINDS - 1, np.int64)
_KIND[128:] = KINDS - 2
for _i, _chars in enumerate(_CLASSES):
    _KIND[np.frombuffer(_chars.encode(), np.uint8)] = _i


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Random value of every byte pair; the sum over a word tells words apart.
_PAIR = np.random.default_rng(0).integers(0, 1 << 63, 1 << 16, np.uint64)


def _repeated_words(data: np.ndarray, line: np.ndarray, lines: int) -> tuple[np.ndarray, np.ndarray]:
    """Words in every line, and those equal to the word before them in the line."""
    before = np.append(np.uint8(32), data[:-1])
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & _SPACE[before])
    if not len(starts):
        return np.zeros(lines), np.zeros(lines)
    before[starts] = 0
    marks = np.add.reduceat(np.where(inside, _PAIR[before.astype(np.uint16) << 8 | data], np.uint64(0)), starts)
    home = line[starts]
    again = np.append(False, (marks[1:] == marks[:-1]) & (home[1:] == home[:-1]))
    return np.bincount(home, minlength=lines), np.bincount(home[again], minlength=lines)


def line_table(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line, and the number of lines of every text.

    A line is described by how often each byte class follows each other one,
    as shares of the line, by its length and by the share of words that repeat
    the word before them; a text has at least one line.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    breaks = data == 10
    line = np.cumsum(breaks) - breaks
    counts = np.array([t.count(b"\n") + 1 for t in texts])
    lines = int(counts.sum())
    kind = _KIND[data]
    follows = (line[1:] == line[:-1]) & ~breaks[1:]
    pairs = np.bincount((line[1:] * KINDS**2 + kind[:-1] * KINDS + kind[1:])[follows], minlength=lines * KINDS**2)
    length = np.bincount(line[~breaks], minlength=lines)
    shares = pairs.reshape(lines, -1) / np.maximum(length, 1)[:, None]
    words, again = _repeated_words(data, line, lines)
    repeats = again / np.maximum(words, 1)
    return np.column_stack([np.sqrt(shares), np.log1p(length), repeats]).astype(np.float32), length, counts


def _blocks(texts: list[bytes]) -> Iterator[list[tuple[bytes, bool, bool]]]:
    """The lines of all texts in order, in blocks of about ``BLOCK_LINES``.

    A text with more lines is cut; the marks tell whether a part begins or ends
    with a line that belongs to the part beside it and is there as a neighbour.
    """
    block, held = [], 0
    for text in texts:
        n = text.count(b"\n") + 1
        if n <= BLOCK_LINES:
            parts = [(text, False, False)]
        else:
            ends = np.append(np.flatnonzero(np.frombuffer(text, np.uint8) == 10), len(text))
            cuts = [(max(i - 1, 0), min(i + BLOCK_LINES, n - 1), i) for i in range(0, n, BLOCK_LINES)]
            parts = ((text[ends[low - 1] + 1 if low else 0:ends[high]], low < i, high >= i + BLOCK_LINES) for low, high, i in cuts)
        for part in parts:
            if held and held + min(n, BLOCK_LINES) > BLOCK_LINES:
                yield block
                block, held = [], 0
            block.append(part)
            held += min(n, BLOCK_LINES)
    if block:
        yield block


def _steps(first: np.ndarray, size: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(runs, rows) of the first line of every run, of every second line, and so on."""
    order = np.argsort(-size, kind="stable")
    live = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), side="left")
    return [(order[:n], first[order[:n]] + i) for i, n in enumerate(live)]


class _Runs:
    """Texts cut into runs of lines, so that long ones take no more steps than short ones.

    ``join`` is what scores of alternatives come to: their sum or the best.
    """

    def __init__(self, odds: np.ndarray, counts: np.ndarray, moves: np.ndarray, join):
        parts = -(-counts // RUN_LINES)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        self.first = np.repeat(np.cumsum(counts) - counts, parts) + number * RUN_LINES
        self.size = np.minimum(np.repeat(counts, parts) - number * RUN_LINES, RUN_LINES)
        self.odds, self.moves, self.join = odds, moves, join
        # Nothing leads to the first line of a text.
        self.entry = np.where((number == 0)[:, None, None], 0.0, moves)
        self.texts = _steps(np.cumsum(parts) - parts, parts)
        through = np.zeros((len(number), 2, 2))
        for i, (runs, rows) in enumerate(_steps(self.first, self.size)):
            through[runs] = self._on(through[runs]) if i else self.entry[runs]
            through[runs, :, 1] += odds[rows, None]
        self.through = through
        # Scores of all that comes before a run, by the label before it, and after it, by its last label.
        self.left = np.where((number == 0)[:, None], [0.0, -np.inf], 0.0)
        self.right = np.zeros((len(number), 2))
        for _, runs in self.texts[1:]:
            self.left[runs] = self._pass(self.left[runs - 1], through[runs - 1])
        for _, runs in reversed(self.texts[1:]):
            self.right[runs - 1] = join(*np.moveaxis(through[runs] + self.right[runs][:, None, :], 2, 0))

    def _pass(self, scores: np.ndarray, ways: np.ndarray) -> np.ndarray:
        return self.join(scores[:, :1] + ways[:, 0], scores[:, 1:] + ways[:, 1])

    def _on(self, through: np.ndarray) -> np.ndarray:
        return self.join(through[:, :, :1] + self.moves[0], through[:, :, 1:] + self.moves[1])

    def groups(self) -> Iterator[tuple[slice, np.ndarray, list]]:
        """(lines, runs, steps within these lines) of about 16 blocks at a time."""
        bounds = np.searchsorted(self.first, np.arange(0, len(self.odds), 16 * BLOCK_LINES))
        for low, high in zip(bounds, np.append(bounds[1:], len(self.first))):
            if low < high:
                runs = np.arange(low, high)
                start = self.first[low]
                yield slice(start, self.first[high - 1] + self.size[high - 1]), runs, _steps(self.first[runs] - start, self.size[runs])


class LineModel:
    """Labels every line good (1) or bad (0) from its own and its neighbours' features."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray, centre: np.ndarray, scale: np.ndarray):
        self.weights, self.moves, self.centre, self.scale = weights, moves, centre, scale

    @staticmethod
    def _with_neighbours(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        first = np.cumsum(counts) - counts
        before, after = np.roll(rows, 1, axis=0), np.roll(rows, -1, axis=0)
        before[first] = 0
        after[first + counts - 1] = 0
        return np.hstack([rows, before, after, np.ones((len(rows), 1), np.float32)])

    def line_odds(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of label 1 for every line on its own, its length, and the number of lines of every text."""
        counts = np.array([t.count(b"\n") + 1 for t in texts])
        odds, length, at = np.empty(counts.sum(), np.float32), np.empty(counts.sum(), np.int32), 0
        for block in _blocks(texts):
            parts, lead, trail = zip(*block)
            features, sizes, lines = line_table(list(parts))
            own = np.ones(len(sizes), bool)
            own[(np.cumsum(lines) - lines)[np.array(lead)]] = False
            own[(np.cumsum(lines) - 1)[np.array(trail)]] = False
            found = (self._with_neighbours((features - self.centre) / self.scale, lines) @ self.weights)[own]
            odds[at:at + len(found)], length[at:at + len(found)] = found, sizes[own]
            at += len(found)
        return odds, length, counts

    def marginals(self, odds: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: P(label 1) of every line, and expected label pairs (2 x 2) of all texts."""
        chain = _Runs(odds, counts, self.moves, np.logaddexp)
        good, pairs = np.empty(len(odds), np.float32), np.zeros((2, 2))
        for lines, runs, steps in chain.groups():
            state = np.column_stack([np.zeros(lines.stop - lines.start), odds[lines]])
            before, ahead, behind = np.empty_like(state), np.empty_like(state), np.empty_like(state)
            for i, (some, now) in enumerate(steps):
                before[now] = ahead[now - 1] if i else chain.left[runs[some]]
                ways = self.moves if i else chain.entry[runs[some]]
                ahead[now] = state[now] + np.logaddexp(before[now, :1] + ways[..., 0, :], before[now, 1:] + ways[..., 1, :])
            behind[chain.first[runs] + chain.size[runs] - 1 - lines.start] = chain.right[runs]
            for _, now in reversed(steps[1:]):
                rest = state[now] + behind[now]
                behind[now - 1] = np.logaddexp(rest[:, :1] + self.moves[:, 0], rest[:, 1:] + self.moves[:, 1])
            both = ahead + behind
            total = np.logaddexp(both[:, 0], both[:, 1])
            good[lines] = np.exp(both[:, 1] - total)
            follows = before[:, 1] > -np.inf  # not so for the first line of a text
            joint = before[:, :, None] + self.moves + (state + behind)[:, None, :] - total[:, None, None]
            pairs += np.exp(joint[follows]).sum(axis=0)
        return good, pairs

    def best_labels(self, odds: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Viterbi: the likeliest label sequence of every text, as one array of 0 and 1."""
        chain = _Runs(odds, counts, self.moves, np.maximum)
        # The last label of every run, from the end of each text back.
        last = (chain._pass(chain.left, chain.through) + chain.right).argmax(axis=1)
        for _, runs in reversed(chain.texts[1:]):
            last[runs - 1] = (chain.left[runs] + chain.through[runs, :, last[runs]]).argmax(axis=1)
        labels = np.empty(len(odds), np.int8)
        for lines, runs, steps in chain.groups():
            best = np.column_stack([np.zeros(lines.stop - lines.start), odds[lines]])
            came = np.zeros(best.shape, np.int8)
            for i, (some, now) in enumerate(steps):
                before = best[now - 1] if i else chain.left[runs[some]]
                ways = before[:, :, None] + (self.moves if i else chain.entry[runs[some]])
                came[now] = ways.argmax(axis=1)
                best[now] += ways.max(axis=1)
            found = np.empty(len(best), np.int8)
            found[chain.first[runs] + chain.size[runs] - 1 - lines.start] = last[runs]
            for _, now in reversed(steps[1:]):
                found[now - 1] = came[now, found[now]]
            labels[lines] = found
        return labels


def fit(texts: list[bytes], labels: list[int], passes: int = 200, decay: float = 1e-3, rate: float = 0.05) -> LineModel:
    """Fit on texts whose lines all carry the text's label, by gradient steps on the whole sample.

    Every fourth text is joined to the one before it, so that the model also
    sees labels change within a text. Without texts of both labels the model
    knows nothing and gives every line even odds.
    """
    size = KINDS**2 + 2
    if len(set(labels)) < 2:
        return LineModel(np.zeros(3 * size + 1), np.zeros((2, 2)), np.zeros(size, np.float32), np.ones(size, np.float32))
    features, _, counts = line_table(texts)
    centre, scale = features.mean(axis=0), features.std(axis=0) + 0.05
    model = LineModel(np.zeros(3 * size + 1), np.zeros((2, 2)), centre, scale)
    truth = np.repeat(np.array(labels, float), counts)
    joined = np.add.reduceat(counts, np.flatnonzero(np.arange(len(counts)) % 4 != 3))
    rows = model._with_neighbours((features - centre) / scale, joined)
    follows = np.ones(len(truth), bool)
    follows[np.cumsum(joined) - joined] = False
    after = np.flatnonzero(follows)
    seen = np.bincount((2 * truth[after - 1] + truth[after]).astype(int), minlength=4).reshape(2, 2).astype(float)
    values = np.zeros(len(model.weights) + 4)
    speed, spread = np.zeros_like(values), np.zeros_like(values)
    for i in range(1, passes + 1):
        model.weights, model.moves = values[:-4].astype(np.float32), values[-4:].reshape(2, 2)
        good, pairs = model.marginals(rows @ model.weights, joined)
        slope = np.concatenate([rows.T @ (truth - good).astype(np.float32), (seen - pairs).ravel()]) / len(rows) - decay * values
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values += rate * (speed / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-8)
    model.weights, model.moves = values[:-4].astype(np.float32), values[-4:].reshape(2, 2)
    return model
