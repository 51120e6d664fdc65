"""Log-likelihood of whole documents under a gated recurrent language model.

Words are counted over all training documents. The most frequent ones are grouped into
classes of words that are about as frequent and occur in similar documents, and all others
form one more class. The network reads the classes of the words so far. From its state one softmax
gives each class a probability, and a second one each word of the class. The last class has
any number of words, also unseen ones, so there a word has its share of the class's count.
Documents run side by side in lanes, in windows of ``WINDOW`` steps, and the state is carried
from window to window until a document ends, so a score covers the complete text.

Every task trains its own copy on its documents by truncated backpropagation, and the
copies' weights are averaged. The head is bounded, so its table can be broadcast; counts
of all other words are joined.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.session import reuse

HEAD_WORDS = 200_000  # words that tasks know by a broadcast table
TIERS = ((1_000, 16), (19_000, 64))  # most frequent words, then the next ones, and the classes (a power of two) that they are dealt to by their company
CLASS_WORDS = sum(words for words, _ in TIERS)
CLASS_SIZES = np.repeat([-(-words // classes) for words, classes in TIERS], [classes for _, classes in TIERS])  # words of each class, at most
CLASSES = len(CLASS_SIZES) + 1  # the last one holds all words without a class of their own
STATE = 16  # size of the network's state
WINDOW = 32  # steps of truncated backpropagation
MOST_WEIGHT = 4  # of a state value in a softmax, so that exponentials of float32 stay in range
MARKERS, SKETCH = 1_000, 16  # words whose presence describes a document, and the size of that description
LANE_STEPS = 1_024  # least steps of a lane, so that small inputs give enough updates
BATCH_WORDS = 6_000_000  # words laid out in lanes together; bounds memory only
BLOCK = 32_768  # numbers of an array that are worked on together, so that they stay in a core's cache

END = b""  # closes every document; no word is empty


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts between ASCII white space with A-Z in lower case, an end after each text, and where each text begins and the last one ends."""
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, b"").view(pa.string())))
    closed = pc.binary_join_element_wise(plain, "\n", "")  # the white space at the end gives an empty last word
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(plain, ""), "", closed))
    return lists.flatten().view(pa.binary()), lists.offsets.to_numpy() - lists.offsets[0].as_py()


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = pc.value_counts(words_of(batch["text"])[0])
        yield pa.RecordBatch.from_arrays([seen.field("values"), seen.field("counts")], names=["word", "n"])


@dataclass
class Vocabulary:
    """The head's words with their counts and classes, and totals of all training words."""

    words: pa.Array
    counts: np.ndarray  # of the head's words, then 0 for any other word
    classes: np.ndarray  # likewise, CLASSES - 1 for any other word
    within: np.ndarray  # likewise, place of a word in its class; 0 in the last class
    tokens: int
    distinct: int

    def places(self, words: pa.Array) -> np.ndarray:
        """Places of words in the head, and its size for others."""
        return pc.fill_null(pc.index_in(words, value_set=self.words), len(self.words)).to_numpy().astype(np.int32)

    def group(self, classes: np.ndarray) -> None:
        """Give the most frequent words these classes."""
        self.classes[: len(classes)] = classes
        order = np.argsort(classes, kind="stable")
        start = np.searchsorted(classes[order], np.arange(CLASSES))
        self.within[order] = np.arange(len(order)) - start[classes[order]]

    def class_counts(self) -> np.ndarray:
        total = np.bincount(self.classes, self.counts, CLASSES)
        total[-1] += self.tokens - total.sum()
        return total

    def shares(self) -> np.ndarray:
        """log10 of each head word's share of the last class, 0 for words of other classes, and then what any other word has besides its count + 1."""
        own = self.classes < CLASSES - 1
        rest = np.log10(self.class_counts()[-1] + self.distinct - own.sum() + 1)
        return np.where(own, 0, np.log10(self.counts + 1) - rest)


def _describe(vocabulary: Vocabulary):
    """For each frequent word, the summed descriptions of the documents around its uses."""
    marks = np.random.default_rng(0).standard_normal((SKETCH, MARKERS))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SKETCH, CLASS_WORDS))
        for batch in batches:
            words, starts = words_of(batch["text"])
            at, doc = vocabulary.places(words), np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            some = at < min(MARKERS, len(vocabulary.words))
            near = np.stack([np.bincount(doc[some], m[at[some]], len(starts) - 1) for m in marks])
            near /= np.maximum(np.linalg.norm(near, axis=0), 1e-9)
            some = at < min(CLASS_WORDS, len(vocabulary.words))
            at, doc = at[some], doc[some]
            for k in range(SKETCH):
                total[k] += np.bincount(at, near[k][doc], CLASS_WORDS)
        words = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(words), *(pa.array(c[words]) for c in total)], names=["word", *(f"s{k}" for k in range(SKETCH))])

    return run


def _cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Cluster numbers of rows, by halving along the widest direction until there are ``k`` (a power of two) of one size."""
    parts = [np.arange(len(rows))]
    while len(parts) < k:
        halves = []
        for part in parts:
            x = rows[part] - rows[part].mean(axis=0) if len(part) else rows[part]
            order = np.argsort(x @ np.linalg.eigh(x.T @ x)[1][:, -1], kind="stable")
            halves += [part[order[: -(-len(part) // 2)]], part[order[-(-len(part) // 2) :]]]
        parts = halves
    mine = np.empty(len(rows), np.int64)
    for number, part in enumerate(parts):
        mine[part] = number
    return mine


def _classes(company: np.ndarray) -> np.ndarray:
    """Classes of the most frequent words, by what describes the documents around them."""
    rows = company / np.maximum(np.linalg.norm(company, axis=1, keepdims=True), 1e-9)
    classes, word, first = np.empty(len(rows), np.int64), 0, 0
    for words, count in TIERS:
        classes[word : word + words] = first + _cluster(rows[word : word + words], count)
        word, first = word + words, first + count
    return classes


class Lanes:
    """Word sequences of documents, laid out side by side so that steps run over all lanes."""

    def __init__(self, sequences: list[np.ndarray], classes: np.ndarray):
        total, longest = sum(map(len, sequences)), max(map(len, sequences))
        count = int(np.clip(total // max(longest, LANE_STEPS), 1, 512))
        lanes: list[list[int]] = [[] for _ in range(count)]
        load = [(0, k) for k in range(count)]
        for d in sorted(range(len(sequences)), key=lambda d: -len(sequences[d])):
            n, k = load[0]
            lanes[k].append(d)
            heapq.heapreplace(load, (n + len(sequences[d]), k))
        steps = -(-max(n for n, _ in load) // WINDOW) * WINDOW
        self.word = np.full((count, steps), len(classes) - 1, np.int32)  # places in the head
        self.before = np.full((count, steps), CLASSES, np.int16)  # class of the word before; CLASSES at a start
        self.doc = np.full((count, steps), len(sequences), np.int32)  # one past the last for padding
        for k, lane in enumerate(lanes):
            at = 0
            for d in lane:
                s = sequences[d]
                self.word[k, at : at + len(s)] = s
                self.before[k, at + 1 : at + len(s)] = classes[s[:-1]]
                self.doc[k, at : at + len(s)] = d
                at += len(s)

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for a in range(0, self.word.shape[1], WINDOW):
            yield tuple(np.ascontiguousarray(x[:, a : a + WINDOW].T) for x in (self.before, self.word, self.doc))


def _blocks(size: int, step: int) -> list[slice]:
    return [slice(a, a + step) for a in range(0, size, step)]


def _chosen_logs(states: np.ndarray, table: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Natural logarithm of each row's target under a softmax."""
    x = states @ table
    own = x[np.arange(len(x)), target]
    return own - np.log(np.exp(x, out=x) @ np.ones(x.shape[1], np.float32))


def _softmax_error(logits: np.ndarray, target: np.ndarray, weight: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the weighted losses for the logits, which it replaces: each row still has to be multiplied by its scale."""
    e = np.exp(logits, out=logits)
    total = e @ np.ones(e.shape[1], np.float32)
    e[np.arange(len(e)), target] -= total
    return e, (weight / total).astype(np.float32)[:, None]


class ClassNetwork:
    """A gated recurrent unit over word classes with a softmax over the next class."""

    SHAPES = ((CLASSES + 1, 3 * STATE), (STATE, 3 * STATE), (STATE, CLASSES), (CLASSES,))
    SIZE = sum(int(np.prod(s)) for s in SHAPES)

    def __init__(self, flat: np.ndarray):
        ends = np.cumsum([int(np.prod(s)) for s in self.SHAPES])
        self.flat = flat.astype(np.float32, copy=False)
        self.read, self.turn, self.out, self.bias = (x.reshape(s) for x, s in zip(np.split(self.flat, ends[:-1]), self.SHAPES))
        self.top = self.flat[ends[1] :].reshape(STATE + 1, CLASSES)  # out and bias

    @classmethod
    def fresh(cls, class_counts: np.ndarray) -> ClassNetwork:
        """A network that gives each class its share of all words."""
        rng = np.random.default_rng(1)
        sizes = [rng.standard_normal(s) * k for s, k in zip(cls.SHAPES, (0.3, 0.2, 0.0, 0.0))]
        sizes[3] = np.log((class_counts + 1) / (class_counts.sum() + CLASSES))
        return cls(np.concatenate([x.ravel() for x in sizes]))

    def run(self, before: np.ndarray, state: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States after each step of a window, each with a one for the bias, and the last one. ``trace`` gets what backpropagation needs."""
        states = np.ones((len(before), STATE + 1, before.shape[1]), np.float32)  # lanes come last, so that gates are whole blocks
        going = (before < CLASSES).astype(np.float32)
        read, turn, state = np.take(self.read.T, before, axis=1), np.ascontiguousarray(self.turn.T), np.ascontiguousarray(state.T)
        for t in range(len(before)):
            old = state * going[t]
            u = turn @ old
            gates = u[: 2 * STATE] + read[: 2 * STATE, t]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            z, r = gates[:STATE], gates[STATE:]
            new = np.tanh(read[2 * STATE :, t] + r * u[2 * STATE :])
            state = np.add(new, z * (old - new), out=states[t, :STATE])
            if trace is not None:
                trace.append((old, u[2 * STATE :], z, r, new))
        return np.ascontiguousarray(states.transpose(0, 2, 1)), state.T

    def class_logs(self, states: np.ndarray) -> np.ndarray:
        """Natural logarithms of the class probabilities after each state."""
        x = states.reshape(-1, STATE + 1) @ self.top
        return x - np.log(np.exp(x) @ np.ones((CLASSES, 1), np.float32))

    def logs(self, states: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each next class after a state."""
        return np.concatenate([_chosen_logs(states[b], self.top, target[b]) for b in _blocks(len(states), BLOCK // STATE)])

    def gradient(
        self, before: np.ndarray, target: np.ndarray, real: np.ndarray, state: np.ndarray, further: Callable[[np.ndarray], np.ndarray] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of a window's mean loss, for all weights in one row, and the last state.

        ``further`` gives the gradient of what else depends on the states (one in each row).
        """
        trace: list = []
        states, last = self.run(before, state, trace)
        rows = states.reshape(-1, STATE + 1)
        target, weight = target.ravel(), (real / max(1, real.sum())).ravel()
        into, d_top = np.empty((len(rows), STATE), np.float32), np.zeros_like(self.top)
        for b in _blocks(len(rows), BLOCK // STATE):
            d, scale = _softmax_error(rows[b] @ self.top, target[b], weight[b])
            into[b] = d @ self.out.T * scale
            d_top += (rows[b] * scale).T @ d
        if further:
            into += further(rows)
        into = np.ascontiguousarray(into.reshape(*before.shape, STATE).transpose(0, 2, 1))
        going = (before < CLASSES).astype(np.float32)
        d_read = np.empty((3 * STATE, *before.shape), np.float32)
        d_turn, carried = np.zeros_like(self.turn), np.zeros_like(into[0])
        for t in range(len(before) - 1, -1, -1):
            old, u, z, r, new = trace[t]
            g = into[t] + carried
            kept = g * z
            d_new = (g - kept) * (1 - new * new)
            through = np.empty((3 * STATE, before.shape[1]), np.float32)
            through[:STATE] = kept * (old - new) * (1 - z)
            through[2 * STATE :] = d_new * r
            through[STATE : 2 * STATE] = through[2 * STATE :] * u * (1 - r)
            d_read[: 2 * STATE, t] = through[: 2 * STATE]
            d_read[2 * STATE :, t] = d_new
            d_turn += old @ through.T
            carried = (self.turn @ through + kept) * going[t]
        by_class = np.stack([np.bincount(before.ravel(), row.ravel(), CLASSES + 1) for row in d_read], axis=1)
        parts = (by_class.astype(np.float32), d_turn, d_top)
        return np.concatenate([p.ravel() for p in parts]), last.copy()


class WordSoftmax:
    """For each class but the last one, a softmax over its words that depends on the network's state."""

    ENDS = np.cumsum((STATE + 1) * CLASS_SIZES)

    def __init__(self, flat: np.ndarray):
        self.flat = flat.astype(np.float32, copy=False)
        self.tables = self.split(self.flat)

    @classmethod
    def split(cls, flat: np.ndarray) -> list[np.ndarray]:
        """A table for each class, with a column for each word; its last row is the bias."""
        return [part.reshape(STATE + 1, -1) for part in np.split(flat, cls.ENDS[:-1])]

    @classmethod
    def fresh(cls, vocabulary: Vocabulary) -> WordSoftmax:
        """Softmaxes that give each word its share of the class's count, whatever the state."""
        softmax = cls(np.zeros(cls.ENDS[-1], np.float32))
        for c, (table, total) in enumerate(zip(softmax.tables, vocabulary.class_counts())):
            own = np.flatnonzero(vocabulary.classes == c)
            table[-1] = -1e4  # places without a word
            table[-1, vocabulary.within[own]] = np.log(vocabulary.counts[own] / total)
        return softmax

    def _classes(self, states: np.ndarray, classes: np.ndarray, within: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each class: the rows whose next word is of it, their states, and the words' places in the class."""
        order = np.argsort(classes.astype(np.uint8), kind="stable")
        ends = np.cumsum(np.bincount(classes, minlength=CLASSES)[:-1]).tolist()
        order = order[: ends[-1]]
        states, within = states[order], within[order]
        for c, (a, b) in enumerate(zip([0, *ends], ends)):
            if a < b:
                yield c, order[a:b], states[a:b], within[a:b]

    def logs(self, states: np.ndarray, classes: np.ndarray, within: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability within its class after a state; 0 in the last class."""
        out = np.zeros(len(states), np.float32)
        for c, rows, s, at in self._classes(states, classes, within):
            out[rows] = _chosen_logs(s, self.tables[c], at)
        return out

    def gradient(self, states: np.ndarray, classes: np.ndarray, within: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the words' summed loss times ``weight``, for all weights in one row, and for the states."""
        flat, into = np.zeros_like(self.flat), np.zeros((len(states), STATE), np.float32)
        tables = self.split(flat)
        for c, rows, s, at in self._classes(states, classes, within):
            d, scale = _softmax_error(s @ self.tables[c], at, weight)
            np.matmul((s * scale).T, d, out=tables[c])
            into[rows] = d @ self.tables[c][:STATE].T * scale
        return flat, into


class Trainer:
    """Both softmaxes and the recurrent unit, trained together by Adam."""

    def __init__(self, weights: np.ndarray, vocabulary: Vocabulary, rate: float):
        self.weights, self.vocabulary, self.rate = weights.astype(np.float32), vocabulary, rate
        self.net, self.words = ClassNetwork(self.weights[: ClassNetwork.SIZE]), WordSoftmax(self.weights[ClassNetwork.SIZE :])
        self.mean, self.var, self.steps = np.zeros_like(self.weights), np.zeros_like(self.weights), 0

    def gradient(self, before: np.ndarray, word: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of a window's mean loss, for all weights in one row, and the last state."""
        target, within, of_words = self.vocabulary.classes[word], self.vocabulary.within[word].ravel(), []

        def further(states: np.ndarray) -> np.ndarray:
            of_words.extend(self.words.gradient(states, target.ravel(), within, 1 / max(1, real.sum())))
            return of_words[1]

        of_classes, last = self.net.gradient(before, target, real, state, further)
        return np.concatenate([of_classes, of_words[0]]), last

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        rate = self.rate / (1 + self.steps / 300) * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for b in _blocks(len(gradient), BLOCK):
            g, mean, var = gradient[b], self.mean[b], self.var[b]
            mean += 0.1 * (g - mean)
            var += 0.01 * (g * g - var)
            self.weights[b] -= rate * mean / (np.sqrt(var) + 1e-7)
        for part in (self.net.out, *(table[:STATE] for table in self.words.tables)):
            np.clip(part, -MOST_WEIGHT, MOST_WEIGHT, out=part)


def _batches(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[tuple[pa.Array, list[np.ndarray], pa.Array]]:
    """(ids, places in the head, other words) of documents, some BATCH_WORDS words at a time."""
    for batch in batches:
        words, starts = words_of(batch["text"])
        places, first = vocabulary.places(words), 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + BATCH_WORDS, "right")) - 1)
            span = slice(starts[first], starts[last])
            other = places[span] == len(vocabulary.words)
            ends = np.append(0, np.cumsum(other))[starts[first : last + 1] - starts[first]]
            others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words[span].filter(pa.array(other)))
            yield batch["id"][first:last], np.split(places[span], starts[first + 1 : last] - starts[first]), others
            first = last


def _train(vocabulary: Vocabulary, start: np.ndarray, rate: float = 0.02):
    """Weights after training on the task's documents, in parts of one size, and how many words they have seen."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, seen = Trainer(start, vocabulary, rate), 0
        for _, places, _ in _batches(batches, vocabulary):
            lanes = Lanes(places, vocabulary.classes)
            state = np.zeros((len(lanes.word), STATE), np.float32)
            for before, word, doc in lanes.windows():
                gradient, state = trainer.gradient(before, word, doc < len(places), state)
                trainer.step(gradient)
            seen += sum(map(len, places))
        if seen:
            parts = np.array_split(trainer.weights, CLASSES)
            yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES)), pa.array([float(seen)] * CLASSES), pa.array(parts)], names=["part", "seen", "weights"])

    return run


def _mean(part: pa.Table) -> pa.Table:
    """Mean of the tasks' weights, by the words they have seen."""
    weights, seen = np.stack(part["weights"].to_numpy()), part["seen"].to_numpy()
    order = np.lexsort((weights[:, 0], seen))  # sums don't depend on which task came first
    return pa.table([part["part"][:1], pa.array([seen[order] @ weights[order].astype(float) / seen.sum()])], names=["part", "weights"])


def _score(vocabulary: Vocabulary, weights: np.ndarray):
    """Scores, and the words outside the head, whose counts are still to be added."""
    share = vocabulary.shares()
    base = np.log10((vocabulary.counts + 1) / (vocabulary.tokens + vocabulary.distinct + 1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, words = ClassNetwork(weights[: ClassNetwork.SIZE]), WordSoftmax(weights[ClassNetwork.SIZE :])
        for ids, places, others in _batches(batches, vocabulary):
            lanes = Lanes(places, vocabulary.classes)
            state = np.zeros((len(lanes.word), STATE), np.float32)
            score = np.zeros(len(places) + 1)
            for before, word, doc in lanes.windows():
                states, state = net.run(before, state)
                states, target = states.reshape(-1, STATE + 1), vocabulary.classes[word.ravel()]
                logs = net.logs(states, target) + words.logs(states, target, vocabulary.within[word.ravel()])
                score += np.bincount(doc.ravel(), logs, len(score))
            columns = [
                ids,
                pa.array([len(p) for p in places], pa.int64()),
                pa.array([float(base[p].sum()) for p in places]),
                pa.array([float(s / np.log(10) + share[p].sum()) for s, p in zip(score, places)]),
                others,
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_tokens", "base_score", "score", "others"])

    return run


def _head(counts: DataFrame) -> list:
    """The most frequent words, HEAD_WORDS at most, most frequent first.

    Words are taken by bands of frequency, so no task sends more than belongs to the head.
    """
    band = F.floor(16 * F.log2("n"))
    size, least = 0, None
    for r in sorted(counts.groupBy(band.alias("band")).count().collect(), key=lambda r: -r.band):
        size += r["count"]
        if size > HEAD_WORDS:
            break
        least = r.band
    words = counts.where(band >= least).collect() if least is not None else []
    return sorted(words, key=lambda r: (-r.n, r.word))


def score_documents(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    ``training`` has the texts to learn from, in ``text_col``. Both scores are log10
    probabilities: ``score`` is the model's and ``base_score`` that of single words with
    one added to each count. ``n_known`` counts tokens seen in training. A null text is
    an empty one, and rows that repeat an id are scored each.
    """
    spark = docs.sparkSession
    texts = training.select(F.col(f"`{text_col}`").cast("binary").alias("text"))
    counts = reuse(texts.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = _head(counts)
    size = len(head)
    vocabulary = Vocabulary(
        pa.array([bytes(r.word) for r in head], pa.binary()),
        np.array([*(r.n for r in head), 0]),
        np.full(size + 1, CLASSES - 1),
        np.zeros(size + 1, np.int64),
        tokens,
        distinct,
    )
    sums = [F.sum(f"s{k}") for k in range(SKETCH)]
    kind = "word long, " + ", ".join(f"s{k} double" for k in range(SKETCH))
    company = np.zeros((min(size, CLASS_WORDS), SKETCH))
    for r in texts.mapInArrow(_describe(vocabulary), kind).groupBy("word").agg(*sums).collect():
        company[r.word] = r[1:]
    vocabulary.group(_classes(company))

    start = np.concatenate([ClassNetwork.fresh(vocabulary.class_counts()).flat, WordSoftmax.fresh(vocabulary).flat])
    sent = spark.sparkContext.broadcast((vocabulary, start))
    trained = texts.withColumn("id", F.lit(0)).mapInArrow(lambda b: _train(*sent.value)(b), "part long, seen double, weights array<float>")
    mean = trained.groupBy("part").applyInArrow(_mean, "part long, weights array<double>").orderBy("part").collect()
    weights = spark.sparkContext.broadcast(np.concatenate([r.weights for r in mean]).astype(np.float32) if mean else start)

    kind = f"id {docs.schema[id_col].dataType.simpleString()}, n_tokens long, base_score double, score double, others array<binary>"
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    scored = reuse(rows.mapInArrow(lambda b: _score(sent.value[0], weights.value)(b), kind)).withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.explode("others").alias("word")).join(counts, "word").groupBy("row")
    rare = rare.agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_tokens") - F.size("others") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
