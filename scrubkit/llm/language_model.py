"""How likely a text is, by logistic mixing of hashed-context bit predictors.

Every word is a path of yes/no decisions.  A frequent word's path is the size
class of its rank and then the bits of the rank.  Any other word is escaped and
spelled bit by bit.  For each decision several predictors, each looking up
another hashed context, give the odds of a one.  They are added in the logistic
domain with weights gated by how much evidence each context has, and a last
table corrects what the mix gets wrong on average.

The contexts of a frequent word are the language that the last function word
shows and how common the word before was.  These make a small number of states,
so the corpus is counted as a table of states by words, and the cost of every
word in every state is worked out once, not once per occurrence.  One more
predictor adapts to the text itself: it expects the words seen so far, as often
as they occurred, and more firmly the more there are.  A spelled word that the
corpus holds is also expected as often as it was seen there, however many such
words there are.  Counts, weights and corrections cover all training texts; a decision
is always predicted without its own count before it teaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubkit.llm.languages import FUNCTION_WORDS
from scrubkit.llm.staging import documents, fold, stage
from scrubkit.llm.word_arrays import Words, mix, slices, split_words

END = mix(np.array([0xE17D]))[0]  # stands for the end of a text among the word hashes
EVIDENCE, CELLS = 16, 24
LANGUAGES, COMMONNESS = len(FUNCTION_WORDS) + 1, 4
STATES = LANGUAGES * COMMONNESS
TRUSTS = (16384, 4096, 1024, 256, 64, 16)
ESCAPED = 31  # size class of a word that is spelled; ranks below 2**31 have smaller classes


def _u(x: int) -> np.uint64:
    return np.uint64(x)


class Mixer:
    """Bit predictors over hashed contexts: tables of counts, gated weights and final corrections."""

    def __init__(self, contexts: int, table_bits: int) -> None:
        self.contexts, self.table_bits = contexts, table_bits
        self.counts = np.zeros((2, contexts << table_bits), np.float32)
        self.weights = np.broadcast_to(np.linspace(0.1, 0.6, EVIDENCE), (contexts, EVIDENCE)).copy()
        self.right = np.linspace(-12, 12, CELLS)

    def slots(self, node: np.ndarray, contexts: list[np.ndarray | np.uint64]) -> np.ndarray:
        """Table rows of every decision, one column per context."""
        out = np.empty((len(node), self.contexts), np.int32)
        node = node.astype(np.uint64) * _u(0x9E3779B97F4A7C15)
        for c, context in enumerate(contexts):
            key = (node ^ context) * _u(0xD6E8FEB86659FD93 + 2 * c)
            out[:, c] = ((key ^ (key >> _u(32))) * _u(0xD6E8FEB86659FD93) >> _u(64 - self.table_bits)).astype(np.int32) + (c << self.table_bits)
        return out

    def add(self, slots: np.ndarray, bits: np.ndarray, times: np.ndarray | None = None) -> None:
        for bit in (0, 1):
            rows = bits == bit
            weight = None if times is None else np.repeat(times[rows], self.contexts)
            self.counts[bit] += np.bincount(slots[rows].ravel(), weight, self.counts.shape[1]).astype(np.float32)

    def prepare(self) -> None:
        """Work out what every table row says of a decision that it has counted, without that one count."""
        n0, n1 = self.counts
        self.odds = np.concatenate([np.log((n1 + 0.3) / (np.maximum(n0 - 1, 0) + 0.3)), np.log((np.maximum(n1 - 1, 0) + 0.3) / (n0 + 0.3))])
        self.gates = np.minimum(np.frexp(np.maximum(n0 + n1 - 1, 0))[1], EVIDENCE - 1) + EVIDENCE * (np.arange(len(n0)) >> self.table_bits)

    def learn(self, slots: np.ndarray, bits: np.ndarray, times: np.ndarray, batch: int = 4096) -> np.ndarray:
        """Adjust weights and corrections along a stream of decisions that the prepared counts include.

        Returns how much evidence every weight and every correction has met.
        """
        size, met = self.weights.size, np.zeros(self.weights.size + CELLS)
        for at in range(0, len(bits), batch):
            s, y, n = slots[at:at + batch], bits[at:at + batch].astype(np.int32), times[at:at + batch]
            x, gate = self.odds[s + (y * self.counts.shape[1])[:, None]], self.gates[s]
            z = np.clip((x * self.weights.ravel()[gate]).sum(axis=1), -11.99, 11.99)
            error = n * (y - 1 / (1 + np.exp(-z)))
            seen = np.bincount(gate.ravel(), (x * x * n[:, None]).ravel(), size)
            self.weights += (0.3 * np.bincount(gate.ravel(), (x * error[:, None]).ravel(), size) / (seen + 100)).reshape(self.weights.shape)
            cell = np.rint((z + 12) * ((CELLS - 1) / 24)).astype(int)
            again, cells = n * (y - 1 / (1 + np.exp(-self.right[cell]))), np.bincount(cell, n, CELLS)
            self.right += np.bincount(cell, again, CELLS) / (cells + 100)
            met += np.concatenate([seen, cells])
        return met

    def finish(self) -> None:
        """Fold counts and weights into one number per table row; scoring then only adds these up."""
        gate = np.minimum(np.frexp(self.counts.sum(axis=0))[1], EVIDENCE - 1)
        context = np.arange(len(gate)) >> self.table_bits
        self.odds = (np.log((self.counts[1] + 0.3) / (self.counts[0] + 0.3)) * self.weights[context, gate]).astype(np.float32)
        self.counts = None

    def log2(self, slots: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Log2 probability of every outcome."""
        z = np.clip(self.odds[slots].sum(axis=1), -11.99, 11.99)
        at = (z + 12) * np.float32((CELLS - 1) / 24)
        low = at.astype(np.int32)
        fixed = self.right.astype(np.float32)
        z = (z + fixed[low] + (fixed[low + 1] - fixed[low]) * (at - low)) / 2
        return -np.log1p(np.exp(np.where(bits == 1, -z, z))) * np.float32(1 / np.log(2))


@dataclass
class Tokens:
    """Words of consecutive texts, each text closed by ``END``; ``first`` bounds the texts among them."""

    hashes: np.ndarray
    first: np.ndarray
    words: Words
    word_of: np.ndarray  # index into words, -1 at an end

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words = split_words(texts)
        n = len(texts)
        first = words.first + np.arange(n + 1)
        hashes, word_of = np.full(first[-1], END), np.full(first[-1], -1, np.int64)
        at = np.arange(len(words.start)) + np.repeat(np.arange(n), np.diff(words.first))
        hashes[at], word_of[at] = words.hashes(), np.arange(len(words.start))
        return cls(hashes, first, words, word_of)


class Ranks:
    """Ranks of frequent words by hash, and the state in which each token of a text occurs."""

    def __init__(self, frequent: np.ndarray) -> None:
        self.size = len(frequent)
        self.order = np.argsort(frequent)
        self.sorted = np.append(frequent[self.order], _u(0))
        owners: dict[str, set[int]] = {}
        for i, words in enumerate(FUNCTION_WORDS.values(), 1):
            for w in words.split():
                owners.setdefault(w, set()).add(i)
        telling = [w for w, langs in owners.items() if len(langs) == 1]
        self.language = np.zeros(self.size + 1, np.int8)  # by rank; the last is any other word
        ranks = self.of(split_words(pa.array([" ".join(telling)])).hashes())
        self.language[ranks] = [min(owners[w]) for w in telling]
        self.language[self.size] = 0

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Rank from 0 of every hash; ``size`` for any other word."""
        at = np.searchsorted(self.sorted[:-1], hashes)
        return np.where(self.sorted[at] == hashes, np.append(self.order, self.size)[at], self.size)

    def states(self, ranks: np.ndarray, first: np.ndarray) -> np.ndarray:
        """State before every token: last language shown in the text, and how common the previous word is."""
        begin = np.zeros(len(ranks), bool)
        begin[first[:-1]] = True
        tongue = self.language[ranks]
        at = np.maximum.accumulate(np.where((tongue > 0) | begin, np.arange(len(ranks)), 0))
        last = np.concatenate([[0], tongue[at][:-1]])
        common = np.concatenate([[0], np.digitize(ranks, [64, 4096]) + 1])[:-1]
        return np.where(begin, 0, last * COMMONNESS + common)


def word_paths(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decisions of the words of rank 0 to ``size`` (the escape): word, node and outcome of each."""
    rank = np.arange(1, size + 2)
    level = np.frexp(rank)[1] - 1
    level[-1] = ESCAPED
    parts = [(rank - 1, (1 << d) | (level >> (5 - d)), level >> (4 - d) & 1) for d in range(5)]
    for d in range(int(level[:-1].max(initial=0))):
        rows = np.flatnonzero((level > d) & (level < ESCAPED))
        left = level[rows] - d
        parts.append((rows, (level[rows] + 1 << 24) + (rank[rows] >> left), rank[rows] >> (left - 1) & 1))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _state_contexts(state: int) -> list[np.uint64]:
    language, common = divmod(state, COMMONNESS)
    return [_u(0), _u(1 + language << 40), _u(1 + common << 44), _u(1 + state << 48)]


def word_costs(table: np.ndarray, table_bits: int = 20) -> np.ndarray:
    """Log2 probability of every word (last column: the escape) in every state, from their counts in ``table``.

    Words share most decisions of their paths, so a state is learnt from as
    many decisions as there are words, each weighing as often as it was taken.
    All of the table is used in every round; small tables take more rounds to settle.
    """
    mixer, (word, node, bit) = Mixer(4, table_bits), word_paths(table.shape[1] - 1)
    decisions, of_path = np.unique(2 * node + bit, return_inverse=True)
    node, bit = decisions >> 1, decisions & 1
    slots = lambda state: mixer.slots(node, _state_contexts(state))
    taken = [np.bincount(of_path, table[state][word], len(node)) for state in range(STATES)]
    for state in range(STATES):
        mixer.add(slots(state), bit, taken[state])
    mixer.prepare()
    rounds = min(800, 8 + (1 << 20) // len(node))
    for state in np.random.default_rng(1).permutation(np.repeat(np.flatnonzero(table.sum(axis=1)), rounds)):
        used = np.flatnonzero(taken[state])
        mixer.learn(slots(state)[used], bit[used], taken[state][used], len(used))
    mixer.finish()
    costs = [np.bincount(word, mixer.log2(slots(s), bit)[of_path], table.shape[1]) for s in range(STATES)]
    return np.array(costs, np.float32)


def spelling(mixer: Mixer, data: np.ndarray, start: np.ndarray, length: np.ndarray,
             block: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Decisions that spell words and the zero byte closing each: word, slots and outcomes.

    They come for ``block`` bytes at a time, so memory doesn't grow with the
    number or length of the words.
    """
    ends = np.cumsum(length + 1)
    begins = ends - length - 1
    for low in range(0, int(ends[-1]) if len(ends) else 0, block):
        high = min(low + block, int(ends[-1]))
        of = slice(np.searchsorted(ends, low, "right"), np.searchsorted(begins, high))
        owner = np.repeat(np.arange(of.start, of.stop), np.minimum(ends[of], high) - np.maximum(begins[of], low))
        place = np.arange(low, high) - begins[owner]
        at = start[owner] + place
        byte = np.where(place < length[owner], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint64)
        past, contexts = np.zeros(len(byte), np.uint64), []
        for k in range(1, 7):
            past |= np.where(place >= k, data[np.maximum(at - k, 0)], 0).astype(np.uint64) << _u(8 * (k - 1))
            if k in (2, 3, 4, 6):
                contexts.append(mix(past + _u(k << 56)))
        slots = [mixer.slots(_u(1 << depth) | byte >> _u(8 - depth), contexts) for depth in range(8)]
        yield np.tile(owner, 8), np.concatenate(slots), np.concatenate([(byte >> _u(7 - depth) & _u(1)).astype(np.int8) for depth in range(8)])


def _tokens(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    for batch in batches:
        for i, j in slices(batch.column(column)):
            part = batch.slice(i, j - i)
            yield part, Tokens.of(part.column(column))


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``word`` (a signed 64-bit hash) and its ``count`` over all rows, ends of texts included."""
    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        word, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return word, np.bincount(at, np.concatenate([p[1] for p in parts]), len(word)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda word, n: pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "count"])
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for _, t in _tokens(batches, 0):
            parts.append(np.unique(t.hashes, return_counts=True))
            if len(parts) > 8:
                parts = [merged(parts)]
                if len(parts[0][0]) > 2_000_000:
                    yield row(*parts.pop())
        if parts:
            yield row(*merged(parts))

    return docs.select(text).mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of up to ``most`` words, most frequent first: all words above the lowest count that fits."""
    step = F.floor(F.log2("count") * 16)
    sizes = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # at most 16 rows per bit of a count
    total, cut = 0, None
    for r in sizes:
        total += r["count"]
        if total > most:
            break
        cut = r["step"]
    if cut is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    t = counts.where(step >= cut).toArrow()
    word, n = t["word"].to_numpy().view(np.uint64), t["count"].to_numpy()
    order = np.lexsort((word, -n))
    return word[order], n[order]


def token_log2(model: tuple[Ranks, np.ndarray, Mixer], t: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log2 probability of every token's path, which tokens are not frequent words, and that of their spelling (0 for others)."""
    ranks, costs, speller = model
    rank = ranks.of(t.hashes)
    spelled = np.flatnonzero((rank == ranks.size) & (t.word_of >= 0))
    word, spent = t.word_of[spelled], np.zeros(len(spelled))
    for owner, slots, outcome in spelling(speller, t.words.data, t.words.start[word], t.words.length[word]):
        cost = np.bincount(owner - owner[0], speller.log2(slots, outcome))
        spent[owner[0]:owner[0] + len(cost)] += cost
    letters = np.zeros(len(rank))
    letters[spelled] = spent
    return costs[ranks.states(rank, t.first), rank].astype(np.float64), rank == ranks.size, letters


@dataclass
class Counted:
    """Probability of words that are not frequent, from their counts and their spelling.

    Every count gives up ``discount``; what this frees goes to the spelling, so
    that the probabilities of all words add up to one.
    """

    discount: float
    total: float
    freed: float

    @classmethod
    def of(cls, total: int, words: int, once: int, twice: int) -> Counted:
        discount = (once + 1) / (once + 2 * twice + 2)
        return cls(discount, float(max(total, 1)), discount * words / total if words else 1.0)

    def log2(self, count: np.ndarray, letters: np.ndarray) -> np.ndarray:
        seen = np.log2(np.maximum(count - self.discount, 1e-300) / self.total)
        return np.logaddexp2(np.where(count > 0, seen, -np.inf), letters + np.log2(self.freed))

    def log2_column(self, count: Column, letters: Column) -> Column:
        new = letters + float(np.log2(self.freed))
        return F.when(count.isNull(), new).otherwise(F.log2((count - self.discount) / self.total + F.pow(F.lit(2.0), new)))


def earlier_in_text(t: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """For every token: how often it occurred before in the same text, and how many tokens came before it."""
    sizes = np.diff(t.first)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    own = mix(t.hashes + text_of.astype(np.uint64) * _u(0x9E3779B97F4A7C15))
    order, at = np.argsort(own, kind="stable"), np.arange(len(own))
    same = np.concatenate([[False], own[order][1:] == own[order][:-1]])[:len(own)]
    times = np.empty(len(own), np.int64)
    times[order] = at - np.maximum.accumulate(np.where(same, 0, at))
    return times, at - t.first[text_of]


def text_parts(log2: np.ndarray, t: Tokens, later: np.ndarray, times: np.ndarray, before: np.ndarray, trusts: tuple[int, ...] = TRUSTS) -> np.ndarray:
    """Per text, the log2 probabilities that ``text_log2`` averages, still without the chances of the tokens marked ``later``."""
    texts = len(t.first) - 1
    text_of = np.repeat(np.arange(texts), np.diff(t.first))
    parts = [np.bincount(text_of, np.where(later, 0, log2), texts) - 1]
    again = np.flatnonzero(times)
    chance = np.exp2(log2[again])
    for k in trusts:
        odds = log2 + np.log2(k)
        odds[again] = np.log2(k * chance + times[again])
        parts.append(np.bincount(text_of, np.where(later, 0, odds) - np.log2(k + before), texts) - np.log2(2 * len(trusts)))
    return np.stack(parts, axis=1)


def text_log2(log2: np.ndarray, t: Tokens, trusts: tuple[int, ...] = TRUSTS) -> np.ndarray:
    """Log2 probability of every text, given that of its tokens by the corpus, with adaptation to the text itself.

    With a trust of ``k``, the corpus counts like ``k`` tokens read before the
    text began.  The result averages over texts that follow the corpus alone
    (one half) and those that follow each of the ``trusts``, so a text without
    habits of its own loses one bit at most.
    """
    return np.logaddexp2.reduce(text_parts(log2, t, np.zeros(len(log2), bool), *earlier_in_text(t), trusts), axis=1)


def rare_words(t: Tokens, rare: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words among the tokens marked ``rare``, spelled out, and how often each occurs."""
    rows = np.flatnonzero(rare & (t.word_of >= 0))
    _, first, times = np.unique(t.hashes[rows], return_index=True, return_counts=True)
    word = t.word_of[rows[first]]
    start, length = t.words.start[word], t.words.length[word]
    bounds = np.concatenate([[0], np.cumsum(length)])
    letters = t.words.data[np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], length)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(word), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]), times


def _spelled(batches: Iterator[pa.RecordBatch], mixer: Mixer) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slots, outcomes and weights of the decisions that spell the words in ``batches`` of ``word`` and ``times``."""
    for batch in batches:
        for i, j in slices(batch.column(0)):
            letters = batch.column(0).slice(i, j - i).cast(pa.large_binary())
            bounds = np.frombuffer(letters.buffers()[1], np.int64)[letters.offset:letters.offset + j - i + 1]
            times = batch.column(1).slice(i, j - i).to_numpy().astype(np.float64)
            for owner, slots, bits in spelling(mixer, np.frombuffer(letters.buffers()[2], np.uint8), bounds[:-1], np.diff(bounds)):
                yield slots, bits, times[owner]


def _sums(df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Totals of ``a`` and ``b`` by ``slot``; there is a fixed number of slots."""
    t = df.groupBy("slot").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).toArrow()
    return tuple(t[c].to_numpy() for c in ("slot", "a", "b"))


def _slot_rows(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero((a != 0) | (b != 0))
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(a[used].astype(np.float64)), pa.array(b[used].astype(np.float64))], ["slot", "a", "b"])


def train_speller(words: DataFrame, table_bits: int = 18, rounds: int = 2) -> Mixer:
    """A finished speller of the rows of ``words`` (``word``, ``times``).

    In each round every task starts from the same weights and learns online from
    its own words; the results are averaged by the evidence behind each weight.
    """
    session, mixer = words.sparkSession.sparkContext, Mixer(4, table_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Mixer(4, table_bits)
        for slots, bits, times in _spelled(batches, own):
            own.add(slots, bits, times)
        yield _slot_rows(*own.counts)

    slot, *counts = _sums(words.mapInArrow(count, "slot int, a double, b double"))
    mixer.counts[:, slot] = counts
    for _ in range(rounds):
        shared = session.broadcast(mixer)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, met = Mixer(4, table_bits), np.zeros(mixer_size)
            own.counts, own.weights, own.right = shared.value.counts, shared.value.weights.copy(), shared.value.right.copy()
            own.prepare()
            for slots, bits, times in _spelled(batches, own):
                met += own.learn(slots, bits, times)
            yield _slot_rows(met * np.concatenate([own.weights.ravel(), own.right]), met)

        mixer_size = mixer.weights.size + CELLS
        slot, total, met = _sums(words.mapInArrow(learn, "slot int, a double, b double"))
        learnt = np.concatenate([mixer.weights.ravel(), mixer.right])
        learnt[slot] = total / met
        mixer.weights, mixer.right = learnt[:-CELLS].reshape(mixer.weights.shape), learnt[-CELLS:]
    mixer.finish()
    return mixer


def train(docs: DataFrame, text: str, frequent: np.ndarray) -> tuple[Ranks, np.ndarray, Mixer]:
    """Ranks of the ``frequent`` words, their costs by state, and the finished speller of all other words.

    The texts are read once: each task counts frequent words by state and lists
    the other words, from which the speller then learns.
    """
    ranks = Ranks(frequent)
    shared, cells = docs.sparkSession.sparkContext.broadcast(ranks), STATES * (len(frequent) + 1)
    names = ["slot", "times", "word"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = shared.value, np.zeros(cells, np.int64)
        for _, t in _tokens(batches, 0):
            rank = known.of(t.hashes)
            seen += np.bincount(known.states(rank, t.first) * (known.size + 1) + rank, minlength=cells)
            words, times = rare_words(t, rank == known.size)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(words), pa.int32()), pa.array(times), words.cast(pa.binary())], names)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(seen[used]), pa.nulls(len(used), pa.binary())], names)

    counted = stage(docs.select(text).mapInArrow(count, "slot int, times long, word binary"), "words-by-state")
    sums = counted.where("slot is not null").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()  # at most ``cells`` rows
    table = np.zeros(cells)
    table[sums["slot"].to_numpy()] = sums["times"].to_numpy()
    rare = counted.where("slot is null").groupBy("word").agg(F.sum("times").alias("times"))
    speller = train_speller(stage(rare, "rare-words"))
    return ranks, word_costs(table.reshape(STATES, -1)), speller


def score(docs: DataFrame, train_on: Column, id_col: str = "doc_id", text: str = "text", codes: int = (1 << 17) - 1,
          lookups: int = 1 << 19, spelled_below: int = 3) -> DataFrame:
    """Log10 probability of every text, learning from the rows where ``train_on`` holds.

    Up to ``codes`` words have a short path; those seen fewer than
    ``spelled_below`` times are spelled, which teaches the speller what new
    words look like.  The counts of all words enter both scores: those of the
    ``lookups`` most frequent words go to every task, all others are joined.
    ``base_score`` is the add-half unigram probability of the same tokens.  A null text is empty and
    consists of its end alone.  Rows with equal ids are scored one by one.
    """
    learnt = docs.where(train_on)
    counts = stage(word_counts(learnt, text), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first()
    n, norm = totals[0], np.log10(totals[0] + 0.5 * (totals[1] + 1))
    word, times = most_frequent(counts, lookups)
    session = docs.sparkSession.sparkContext
    frequent = times >= spelled_below
    model = session.broadcast(train(learnt, text, word[frequent][:codes]))
    counted_words = Counted.of(n - int(times[frequent][:codes].sum()), totals[1] - len(word[frequent][:codes]), *totals[2:])
    order = np.argsort(word)
    table = session.broadcast((word[order], times[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counted = table.value
        for part, t in _tokens(batches, 1):
            texts = len(t.first) - 1
            text_of = np.repeat(np.arange(texts), np.diff(t.first))
            at = np.minimum(np.searchsorted(words, t.hashes), max(0, len(words) - 1))
            known = words[at] == t.hashes if len(words) else np.zeros(len(t.hashes), bool)
            c = np.where(known, counted[at] if len(words) else 0, 0)
            base = np.bincount(text_of[known], np.log10(c[known] + 0.5) - norm, texts)
            log2, spelled, letters = token_log2(model.value, t)
            now = spelled & known
            log2[now] += counted_words.log2(c[now], letters[now])
            earlier, before = earlier_in_text(t)
            parts = text_parts(log2, t, ~known, earlier, before)
            rare = pa.StructArray.from_arrays([pa.array(x[~known]) for x in (t.hashes.view(np.int64), log2, letters, earlier)], ["word", "path", "letters", "earlier"])
            bounds = np.concatenate([[0], np.cumsum(np.bincount(text_of[~known], minlength=texts))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(np.diff(t.first)), pa.array(np.bincount(text_of[known], minlength=texts)), pa.array(base),
                pa.array(list(parts), pa.list_(pa.float64())), pa.ListArray.from_arrays(pa.array(bounds), rare)],
                ["doc_id", "n_tokens", "n_known", "base", "parts", "rare"])

    key = docs.schema[id_col].dataType.simpleString()
    scored = stage(docs.select(id_col, text).mapInArrow(
        run, f"doc_id {key}, n_tokens long, n_known long, base double, parts array<double>, "
             "rare array<struct<word: long, path: double, letters: double, earlier: long>>")
        .withColumn("_row", F.monotonically_increasing_id()), "scores")
    log2 = F.col("path") + counted_words.log2_column(F.col("count"), F.col("letters"))
    odds = [F.when(F.col("earlier") == 0, F.col("log2") + float(np.log2(k))).otherwise(F.log2(k * F.pow(F.lit(2.0), F.col("log2")) + F.col("earlier"))) for k in TRUSTS]
    rare = (scored.select("_row", F.inline("rare")).join(counts, "word", "left").withColumn("log2", log2).groupBy("_row")
            .agg(F.count("count").alias("n_rare"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5) - float(norm)).alias("rare_base"),
                 F.array(*[F.sum(x) for x in (F.col("log2"), *odds)]).alias("rare_parts")))
    parts = F.when(F.col("rare_parts").isNull(), F.col("parts")).otherwise(F.zip_with("parts", "rare_parts", lambda a, b: a + b))
    top = F.array_max("all_parts")
    total = top + F.log2(F.aggregate("all_parts", F.lit(0.0), lambda done, x: done + F.pow(F.lit(2.0), x - top)))
    return scored.drop("rare").join(rare, "_row", "left").withColumn("all_parts", parts).select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), (total * float(np.log10(2))).alias("score"))


def bits_per_byte(log10_probability: Column, text: Column) -> Column:
    """Total cost of a text divided by its size; null for empty texts."""
    return F.try_divide(-log10_probability / F.log10(F.lit(2.0)), F.octet_length(text))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document; each fifth id (by checksum) is held out from learning."""
    held_out = fold(F.col("doc_id")) == 1
    scores = score(documents(spark, folder), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
