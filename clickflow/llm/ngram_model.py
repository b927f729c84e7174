"""Word language model with interpolated modified Kneser-Ney smoothing, order 3.

`train` counts the corpus in two Spark passes and stores the model as
sorted arrays, a few files per shard, in the folder that all executors
share.  `score` maps those files into each worker's memory and sums the
log10 probabilities of whole texts.

The probability of word w after the words u v is

    (c(u v w) - D(c)) / c(u v) + g(u v) * P(w | v),    g(u v) = (D1*N1 + D2*N2 + D3*N3+) / c(u v)

where N1, N2, N3+ count the distinct successors of u v seen once, twice and
more.  P(w | v) is the same formula over the number of distinct words found
before v w, and P(w) over the number found before w, interpolated with a
uniform share for every word and one unknown word.  The three discounts D of
each order follow from how many entries were counted once to four times.  A
text is preceded by two start marks that are never predicted and followed by
an end mark that is.

Defined cases: a null or empty text has one token, its end; a model trained
on nothing gives every token probability 1; repeated rows count repeatedly.
Columns of the input beyond the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.batches import small_batches
from clickflow.llm.compact_arrays import counts_at, find_between, find_keys, offsets_at, pack_counts, pack_keys, pack_offsets, scramble
from clickflow.llm.shared_files import map_arrays, new_folder, write_arrays
from clickflow.llm.words import hash_words, mix, ragged, text_slices

END = np.uint64(0xE0D0E0D0E0D0E0D0)
#: Counts are merged in memory until this many distinct keys are held, then passed on.
HELD_KEYS = 1 << 21
#: Contexts from here on are no words; they carry a shard's totals along with its pairs.
TOTALS = 1 << 40
#: What follows a pair of words is summed when it is needed, unless it is more than so many different words.
FEW = 4


def _tokens(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of a slice of rows with END after each text; ends: the index of each END."""
    for first, last, data, borders in text_slices(batch.column(column)):
        words, at = hash_words(data, borders)
        ends = at[1:] + np.arange(last - first)
        tokens = np.insert(words, at[1:], END)
        yield first, last, tokens, ends


def _sum_entries(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words after each context, in order, with the sums of their counts."""
    order = np.lexsort((word, context))
    context, word, n = context[order], word[order], n[order]
    first = np.flatnonzero(np.r_[True, (context[1:] != context[:-1]) | (word[1:] != word[:-1])])
    return context[first], word[first], np.add.reduceat(n, first)


def _pack(values: np.ndarray) -> bytes:
    """Compressed with all first bytes in front, then all second ones, and so on."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, size: int, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    raw = pa.decompress(data, size * width, "zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(width, size).T.copy().view(dtype).ravel()


#: Single words are sent in the same form, as contexts that no word follows.
ENTRIES = "shard int, size long, context binary, word binary, n binary"


def _deal(shard: np.ndarray, context: np.ndarray, word: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """One row per shard with its entries in packed arrays, which cost no row each."""
    order = np.argsort(shard, kind="stable")
    full, first = np.unique(shard[order], return_index=True)
    parts = [order[a:b] for a, b in zip(first, np.r_[first[1:], len(order)], strict=True)]
    steps = [np.diff(context[p], prepend=np.uint64(0)) for p in parts]
    columns = [pa.array(full, pa.int32()), pa.array([len(p) for p in parts], pa.int64())]
    columns += [pa.array([_pack(x) for x in xs], pa.binary()) for xs in (steps, [word[p] for p in parts], [n[p] for p in parts])]
    return pa.record_batch(columns, names=["shard", "size", "context", "word", "n"])


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Each shard of a partition with its distinct entries and their counts."""
    held: dict[int, list] = {}
    for b in batches:
        for shard, size, context, word, n in zip(*(c.to_pylist() for c in b.columns), strict=True):
            held.setdefault(shard, []).append((np.cumsum(_unpack(context, size, np.uint64)), _unpack(word, size, np.uint32), _unpack(n, size, np.int64)))
    for shard in sorted(held):
        parts = held.pop(shard)
        yield shard, *_sum_entries(*(np.concatenate([p[k] for p in parts]) for k in range(3)))


def _deal_counts(shard: np.ndarray, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return _deal(shard, keys, np.zeros(len(keys), np.uint32), n)


def _partial_counts(slices: Iterable[np.ndarray], shard_of) -> Iterator[pa.RecordBatch]:
    """Count keys before the shuffle, in memory that does not grow with the partition."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        keys, n = (np.concatenate([h[k] for h in held]) for k in (0, 1))
        held.clear()
        keys, _, n = _sum_entries(keys, np.zeros(len(keys), np.uint32), n)
        return _deal_counts(shard_of(keys), keys, n)

    for keys in slices:
        distinct, counts = np.unique(keys, return_counts=True)
        held.append((distinct, counts.astype(np.int64)))
        if sum(len(k) for k, _ in held) > HELD_KEYS:
            yield flush()
    if held:
        yield flush()


def _narrow(counts: np.ndarray) -> np.ndarray:
    """The same numbers in the fewest bytes that hold the largest."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def _discounts(n: list[int]) -> np.ndarray:
    """Discounts for counts 0, 1, 2, 3 and more; a fixed 0.5 where the sample is too small to tell."""
    n1, n2, n3, n4 = n
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    d = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0, *(min(max(x, 0.05), k - 0.05) for k, x in enumerate(d, 1))])


@dataclass
class Model:
    """Where the arrays lie, and the totals that scoring needs."""

    folder: str
    shards: int
    word_base: list[int]  # position of each shard's first word; the last entry is the number of words
    tokens: int
    triple_discounts: np.ndarray | None = None
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    pair_types: int = 0
    word_types: tuple[int, int, int] = (0, 0, 0)  # words found after one, two, more distinct words
    context_shards: frozenset[int] = frozenset()  # shards that hold any pair of preceding words
    _open: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    @property
    def n_words(self) -> int:
        return self.word_base[-1]

    @property
    def pair_bits(self) -> int:
        """Bits of two ids; the start mark has the largest one."""
        return 2 * self.n_words.bit_length()

    def arrays(self, kind: str, shard: int) -> dict[str, np.ndarray]:
        if (kind, shard) not in self._open:
            self._open[kind, shard] = map_arrays(f"{self.folder}/{kind}-{shard}.npy")
        return self._open[kind, shard]

    def pair_keys(self, pairs: np.ndarray) -> np.ndarray:
        """The keys under which pairs of ids, 32 bits each, are stored."""
        half = np.uint64(self.pair_bits // 2)
        return scramble(pairs >> np.uint64(32) << half | pairs & np.uint64(0xFFFFFFFF), self.pair_bits)

    def word_shard(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.shards)) >> np.uint64(32)

    def id_shard(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.word_base[1:-1], ids, "right")

    def _runs(self, shards: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Runs of equal shards in sorted order."""
        if len(shards):
            first = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]])
            for a, b in zip(first, np.r_[first[1:], len(shards)], strict=True):
                yield int(shards[a]), slice(a, b)

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each sorted distinct hash in the stored words, -1 for an unknown one."""
        ids = np.full(len(hashes), -1, np.int64)
        for shard, run in self._runs(self.word_shard(hashes)):
            if self.word_base[shard] == self.word_base[shard + 1]:
                continue  # no word fell into this shard, so it has no file
            stored = self.arrays("words", shard)["hash"]
            at = np.minimum(np.searchsorted(stored, hashes[run]), len(stored) - 1)
            ids[run] = np.where(stored[at] == hashes[run], at + self.word_base[shard], -1)
        return ids

    def by_id(self, kind: str, ids: np.ndarray) -> np.ndarray:
        """Counts stored for each word, for sorted ids."""
        out = [self.arrays(kind, shard)["n"][ids[run] - self.word_base[shard]] for shard, run in self._runs(self.id_shard(ids))]
        return np.concatenate(out) if out else np.empty(0)

    def pair_counts(self, pairs: np.ndarray, previous: np.ndarray) -> np.ndarray:
        """How often each sorted distinct pair was counted."""
        out = np.zeros(len(pairs), np.int64)
        keys = self.pair_keys(pairs)
        for shard, run in self._runs(self._pair_shard(previous)):
            stored = self.arrays("pairs", shard)
            at, found = find_keys(stored, "pair", keys[run], self.pair_bits)
            out[run] = np.where(found, counts_at(stored, "n", at), 0)
        return out

    def context_shard(self, contexts: np.ndarray) -> np.ndarray:
        return ((mix(contexts) >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)).astype(np.int64)

    def after_two(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per pair of preceding words: its count and its distinct successors seen once, twice, more; and how often the word followed."""
        after, n = np.zeros((len(contexts), 4), np.int64), np.zeros(len(contexts), np.int64)
        shards = self.context_shard(contexts)
        order, keys = np.argsort(shards, kind="stable"), self.pair_keys(contexts)
        for shard, run in self._runs(shards[order]):
            if shard not in self.context_shards:
                continue
            rows, stored = order[run], self.arrays("contexts", shard)
            at, found = find_keys(stored, "context", keys[rows], self.pair_bits)
            rows, at = rows[found], at[found]
            if not len(rows):
                continue
            low, end = offsets_at(stored, "begin", at), offsets_at(stored, "begin", at + 1)
            few = counts_at(stored, "n", low[:, None] + np.arange(FEW)) * (np.arange(FEW) < (end - low)[:, None])
            sums = np.stack([few.sum(1), (few == 1).sum(1), (few == 2).sum(1)], 1)
            many = end - low > FEW
            sums[many] = stored["many_sums"][np.searchsorted(stored["many"], at[many])]
            after[rows, :3] = sums
            after[rows, 3] = end - low - sums[:, 1] - sums[:, 2]
            place, found = find_between(stored["word"], low, end, words[rows].astype(np.uint32))
            n[rows] = np.where(found, counts_at(stored, "n", place), 0)
        return after, n

    def _pair_shard(self, previous: np.ndarray) -> np.ndarray:
        """The start mark has the id after the last word and lies with the last shard."""
        return self.id_shard(np.minimum(previous, self.n_words - 1))


def _previous(ends: np.ndarray, ids: np.ndarray, start: int) -> np.ndarray:
    """The id before each one of the same text, the start mark before its first."""
    previous = np.empty(len(ids), np.int64)
    previous[1:] = ids[:-1]
    previous[np.r_[0, ends[:-1] + 1]] = start
    return previous


def train(texts: DataFrame, text: str = "text") -> Model:
    """Count the texts of one column; the session's shuffle partitions set the number of shards."""
    spark = texts.sparkSession
    small_batches(spark)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_folder(spark, "ngram-model")
    texts = texts.select(F.col(text).alias("text"))
    model = Model(folder, shards, [0], 0)
    counts = "shard int, key long, n long"

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _partial_counts((t for b in batches for _, _, t, _ in _tokens(b, 0)), model.word_shard)

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, words, _, n in _dealt(batches):
            write_arrays(f"{folder}/words-{shard}.npy", {"hash": words, "n": _narrow(n)})
            yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([len(words)]), pa.array([int(n.sum())])], names=["shard", "key", "n"])

    stored = {r.shard: r for r in texts.mapInArrow(count_words, ENTRIES).repartitionById(shards, F.col("shard")).mapInArrow(store_words, counts).collect()}
    sizes = [stored[s].key if s in stored else 0 for s in range(shards)]
    model.word_base = np.cumsum([0, *sizes]).tolist()
    model.tokens = sum(r.n for r in stored.values())
    if not model.tokens:
        return model
    if model.n_words >= 1 << 32:
        raise ValueError("the corpus has over 4 billion distinct words; pairs are packed into 64 bits")

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            context, word = (np.concatenate([h[k] for h in held]) for k in (0, 1))
            held.clear()
            context, word, n = _sum_entries(context, word, np.ones(len(word), np.int64))
            return _deal(model.context_shard(context), context, word, n)

        for b in batches:
            for _, _, tokens, ends in _tokens(b, 0):
                distinct, at = np.unique(tokens, return_inverse=True)
                ids = model.word_ids(distinct)[at]
                previous = _previous(ends, ids, model.n_words)
                held.append(((previous << 32 | _previous(ends, previous, model.n_words)).view(np.uint64), ids.astype(np.uint32)))
                if sum(len(w) for _, w in held) > HELD_KEYS:
                    yield flush()
        if held:
            yield flush()

    def store_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Store the words after each pair of words; pass on how many words precede each pair."""
        for shard, context, word, n in _dealt(batches):
            first = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
            size, keys = np.diff(np.r_[first, len(context)]), model.pair_keys(context[first])
            sums = np.stack([np.add.reduceat(x.astype(np.int64), first) for x in (n, n == 1, n == 2)], 1)
            order = np.argsort(keys)
            rows, many = ragged(first[order], size[order]), np.flatnonzero(size[order] > FEW)
            arrays = pack_keys("context", keys[order], model.pair_bits) | pack_offsets("begin", np.r_[0, np.cumsum(size[order])])
            arrays |= {"word": word[rows], "many": many.astype(np.uint32), "many_sums": _narrow(np.r_[sums[order[many]], [[0, 0, 0]]])}
            write_arrays(f"{folder}/contexts-{shard}.npy", arrays | pack_counts("n", n[rows]))
            totals = np.array([*_count_of_counts(n), 1])
            previous, word, before = _sum_entries(context >> np.uint64(32), word, np.ones(len(word), np.int64))
            to = model._pair_shard(previous.astype(np.int64))
            names = np.array([0, 1, 2, 3, 4 + shard], np.uint64) + np.uint64(TOTALS)
            yield _deal(np.r_[to, [to[0]] * 5], np.r_[previous, names], np.r_[word, np.zeros(5, np.uint32)], np.r_[before, totals])

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Store a shard's pairs and what is summed per preceding word; pass on how many words precede each word."""
        for shard, context, word, n in _dealt(batches):
            pair = context < TOTALS
            passed = -5 - (context[~pair] - np.uint64(TOTALS)).astype(np.int64), n[~pair]
            pairs, n = context[pair] << np.uint64(32) | word[pair], n[pair]
            previous = (pairs >> np.uint64(32)).astype(np.int64) - model.word_base[shard]
            size = max(sizes[shard], int(previous.max()) + 1)
            sums = [np.bincount(previous, n, size)] + [np.bincount(previous, k, size) for k in (n == 1, n == 2, n > 2)]
            keys = model.pair_keys(pairs)
            order = np.argsort(keys)
            arrays = pack_keys("pair", keys[order], model.pair_bits) | pack_counts("n", n[order])
            write_arrays(f"{folder}/pairs-{shard}.npy", arrays | {"after": _narrow(np.stack(sums, 1))})
            words, before = np.unique(pairs & np.uint64(0xFFFFFFFF), return_counts=True)
            ids = words.astype(np.int64)
            # Negative keys carry totals to the next step: the shard's own counts of counts and those passed on.
            keys, values = np.r_[ids, -1, -2, -3, -4, passed[0]], np.r_[before, _count_of_counts(n), passed[1]].astype(np.int64)
            yield _deal_counts(np.r_[model.id_shard(ids), [0] * (4 + len(passed[0]))], keys.view(np.uint64), values)

    def store_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, _, n in _dealt(batches):
            keys = keys.view(np.int64)
            word = keys >= 0
            before = np.zeros(sizes[shard], np.int64)
            before[keys[word] - model.word_base[shard]] = n[word]
            write_arrays(f"{folder}/before-{shard}.npy", {"n": _narrow(before)})
            found = [*zip(keys[~word].tolist(), n[~word].tolist(), strict=True), (1, int(n[word].sum()))]
            found += [(10 + k, v) for k, v in enumerate([*_count_of_counts(n[word]), int((n[word] > 2).sum())], 1)]
            yield pa.record_batch([pa.array([shard] * len(found), pa.int32()), pa.array([k for k, _ in found]), pa.array([v for _, v in found])], names=["shard", "key", "n"])

    triples = texts.mapInArrow(count_triples, ENTRIES).repartitionById(shards, F.col("shard")).mapInArrow(store_triples, ENTRIES)
    pairs = triples.repartitionById(shards, F.col("shard")).mapInArrow(store_pairs, ENTRIES)
    totals = pairs.repartitionById(shards, F.col("shard")).mapInArrow(store_before, counts).groupBy("key").agg(F.sum("n").alias("n"))
    total = {r.key: r.n for r in totals.collect()}  # 14 sums and one row per shard
    model.triple_discounts = _discounts([total[-k] for k in (5, 6, 7, 8)])
    model.context_shards = frozenset(-9 - k for k in total if k <= -9)
    model.pair_discounts = _discounts([total[-k] for k in (1, 2, 3, 4)])
    model.word_discounts = _discounts([total[10 + k] for k in (1, 2, 3, 4)])
    model.pair_types, model.word_types = total[1], (total[11], total[12], total[15])
    return model


def log_probabilities(model: Model, tokens: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 P of each token after the two before it, and how often the token was counted in training."""
    if not model.tokens:
        return np.zeros(len(tokens)), np.zeros(len(tokens), np.int64)
    distinct, at = np.unique(tokens, return_inverse=True)
    word_ids = model.word_ids(distinct)
    known = word_ids >= 0
    count, before = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
    count[known], before[known] = model.by_id("words", word_ids[known]), model.by_id("before", word_ids[known])
    d = model.word_discounts
    uniform = float(np.dot(d[1:], model.word_types)) / model.pair_types / (model.n_words + 1)
    lower = (before - d[np.minimum(before, 3)]) / model.pair_types + uniform

    ids = word_ids[at]
    previous = _previous(ends, ids, model.n_words)
    p = lower[at]
    seen = np.flatnonzero(previous >= 0)
    contexts, context_at = np.unique(previous[seen], return_inverse=True)
    after = np.concatenate([model.arrays("pairs", s)["after"][contexts[run] - model.word_base[s]] for s, run in model._runs(model._pair_shard(contexts))]) if len(contexts) else np.zeros((0, 4))
    d = model.pair_discounts
    total, share = np.maximum(after[:, 0], 1), after[:, 1:] @ d[1:]
    share = np.where(after[:, 0] > 0, share / total, 1.0)
    p[seen] *= share[context_at]
    both = seen[ids[seen] >= 0]
    pairs, pair_at = np.unique((previous[both] << 32 | ids[both]).view(np.uint64), return_inverse=True)
    n = model.pair_counts(pairs, (pairs >> np.uint64(32)).astype(np.int64))
    gain = (n - d[np.minimum(n, 3)])[pair_at]
    p[both] += gain / total[context_at[ids[seen] >= 0]]

    earlier = _previous(ends, previous, model.n_words)
    seen = np.flatnonzero((previous >= 0) & (earlier >= 0))
    after, n = model.after_two((previous[seen] << 32 | earlier[seen]).view(np.uint64), ids[seen])
    d, found = model.triple_discounts, after[:, 0] > 0
    seen, after, n = seen[found], after[found], n[found]
    p[seen] = (n - d[np.minimum(n, 3)] + after[:, 1:] @ d[1:] * p[seen]) / after[:, 0]
    return np.log10(p), count[at]


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: tokens, known tokens, the model's log10 probability, an add-one unigram score and perplexity."""
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double, perplexity double"

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, last, tokens, ends in _tokens(b, 1):
                logs, count = log_probabilities(model, tokens, ends)
                base = np.log10((count + 1) / (model.tokens + model.n_words + 1))
                begins = np.r_[0, ends[:-1] + 1]
                n, total = ends + 1 - begins, np.add.reduceat(logs, begins)
                columns = [n, np.add.reduceat((count > 0).astype(np.int64), begins), np.add.reduceat(base, begins), total, 10 ** np.minimum(-total / n, 300)]
                yield pa.record_batch([b.column(0).slice(first, last - first), *map(pa.array, columns)], names=[key, "n_tokens", "n_known", "base_score", "score", "perplexity"])

    return docs.select(key, text).mapInArrow(score_batches, schema)
