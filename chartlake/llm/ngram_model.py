"""A trigram language model kept as a trie of Elias-Fano levels.

Spark counts the n-grams of the training texts and deals them by hash into parts of
about equal size. The file of a part holds three levels of ascending integers: words,
word pairs, and the words that follow each pair. The followers of pair number j are
stored as j * 2^28 + the follower's hash, so a level is its own list of pointers, and a
follower is found as the successor of its place within its context. Beside the levels
stand the words' exact counts and the quantised weights of pairs and followers.

A text is scored where it lies: tasks map one part after the other and look up the
n-grams of many texts at once, so neither model nor texts are sent around.

Probabilities are smoothed by the shorter context: with c(h) occurrences of a context,
P(w | h) = (c(h w) + strength * P(w | h without its first word)) / (c(h) + strength),
and P(w) = (c(w) + 1) / (N + V + 1).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.monotone import MonotoneSequence
from chartlake.llm.shared_files import filesystem
from chartlake.session import materialize, scratch_path

FOLLOWER_BITS, PAIR_BITS = 28, 36
#: Hashes of the end of a text, and of what follows it.
END, NOTHING = (np.uint64(xxhash.xxh3_64_intdigest(mark)) for mark in (b" end", b" nothing"))
#: Steps of the quantised weights for each halving.
STEPS = 1024


class _Hashes(dict):
    """The hash of each word, remembered while there are fewer than ``most`` words."""

    def __init__(self, most: int = 250_000):
        self.most = most

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.most:
            self[word] = value
        return value


def _word_hashes(text: bytes, known: _Hashes, size: int = 1 << 20) -> list[np.ndarray]:
    """Hashes of a text's words and of its end. A very long text is split in pieces."""
    found, at = [], 0
    while at < len(text):
        piece = text[at : at + size]
        if at + size < len(text):  # up to the last blank, or a longer piece without one
            cut = max(piece.rfind(b) for b in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
            if cut <= 0:
                size *= 2
                continue
            piece = piece[:cut]
        words = piece.lower().split()
        found.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        at += len(piece)
    return [*found, np.array([END])]


def _part(code: np.ndarray, parts: int) -> np.ndarray:
    return ((code >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _trigrams(words: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where trigrams begin in texts laid end to end, and the part and key of each. The
    last word of a text begins one with the text's end and nothing."""
    at = np.flatnonzero(words != END)
    second, third = words[at + 1], words[np.minimum(at + 2, len(words) - 1)]
    third = np.where(second == END, NOTHING, third)
    pair = words[at] * np.uint64(0x9E3779B97F4A7C15) + second
    pair = (pair ^ pair >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    pair ^= pair >> np.uint64(32)
    return at, _part(pair, parts), pair << np.uint64(FOLLOWER_BITS) | third >> np.uint64(64 - FOLLOWER_BITS)


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending keys and their counts, byte by byte of each number, so that empty ones compress."""
    planes = lambda x: x.view(np.uint8).reshape(len(x), -1).T.tobytes()
    return planes(np.diff(keys, prepend=np.uint64(0))) + planes(counts.astype(np.uint32))


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(data, np.uint8).reshape(12, -1)
    numbers = lambda x, kind: np.ascontiguousarray(x.T).view(kind).ravel()
    return np.cumsum(numbers(planes[:8], np.uint64)), numbers(planes[8:], np.uint32)


def _merge(packed: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts. Each array goes as soon as it is used."""
    keys, counts = (np.concatenate(x) for x in zip(*map(_unpack, packed), strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    del order
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first, dtype=np.uint64)


def _batches(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[tuple[list, np.ndarray]]:
    """Keys of texts and their word hashes end to end, about ``n_words`` at a time."""
    known, keys, held, size = _Hashes(), [], [], 0
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"].cast(pa.binary()), strict=True):
            more = _word_hashes(text.as_py() or b"", known)
            keys.append(key.as_py())
            held += more
            size += sum(map(len, more))
            if size >= n_words:
                yield keys, np.concatenate(held)
                keys, held, size = [], [], 0
    if keys:
        yield keys, np.concatenate(held)


def _count(parts: int, word_parts: int, n_words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _batches(batches, n_words):
            _, part, key = _trigrams(words, parts)
            for level, of_part, keys, n in (("words", _part(words, word_parts), words, word_parts), ("pairs", part, key, parts)):
                keys = keys[np.argsort(of_part, kind="stable")]
                ends = np.cumsum(np.bincount(of_part, minlength=n))
                for number, some in enumerate(np.split(keys, ends[:-1])):
                    if len(some):
                        data = _pack(*np.unique(some, return_counts=True))
                        yield pa.RecordBatch.from_pylist([{"level": level, "part": number, "data": data}])

    return count


def _quantised(share: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log2(share) * STEPS), 65535).astype(np.uint16)


def _share(quantised: np.ndarray) -> np.ndarray:
    return np.exp2(quantised / -STEPS)


def _levels(level: str, keys: np.ndarray, counts: np.ndarray, strength: float) -> dict[str, np.ndarray]:
    """The arrays of a part's file."""
    if level == "words":
        return {**_named("words", MonotoneSequence.of(keys)), "counts": counts}
    pair = keys >> np.uint64(FOLLOWER_BITS)
    first = np.flatnonzero(np.diff(pair, prepend=pair[0] + np.uint64(1)))
    pair, sizes = pair[first], np.diff(first, append=len(pair))
    total = np.add.reduceat(counts, first)
    levels = {**_named("pairs", MonotoneSequence.of(pair)), "backoff": _quantised(strength / (total + strength))}
    levels["share"] = _quantised(counts / (np.repeat(total, sizes) + strength))
    # The number of the pair takes the place of its hash.
    keys &= np.uint64((1 << FOLLOWER_BITS) - 1)
    keys |= np.repeat(np.arange(len(first), dtype=np.uint64) << np.uint64(FOLLOWER_BITS), sizes)
    return {**levels, **_named("followers", MonotoneSequence.of(keys))}


def _named(name: str, s: MonotoneSequence) -> dict[str, np.ndarray]:
    return {f"{name} low": s.low, f"{name} high": s.high, f"{name} zeros": s.zeros, f"{name} bits": np.array([s.bits])}


def _write(path: str, arrays: dict[str, np.ndarray]) -> None:
    """One Arrow file whose buffers can be mapped. It gets its name when it is whole, so a
    repeated task replaces it by an equal one."""
    fs, at_path = filesystem(path)
    fs.create_dir(at_path.rsplit("/", 1)[0], recursive=True)
    schema = pa.schema([pa.field(name, pa.large_binary(), metadata={"kind": x.dtype.str}) for name, x in arrays.items()])
    own = f"{at_path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(own, compression=None) as sink, pa.ipc.new_file(sink, schema) as writer:
        writer.write_batch(pa.record_batch([pa.array([x.tobytes()], pa.large_binary()) for x in arrays.values()], schema=schema))
    fs.move(own, at_path)


class _Part:
    """A mapped file of the model; read whole where the store can't map files."""

    def __init__(self, path: str):
        fs, at_path = filesystem(path)
        self.missing = fs.get_file_info(at_path).type == pafs.FileType.NotFound
        if not self.missing:
            self.source = pa.memory_map(at_path) if isinstance(fs, pafs.LocalFileSystem) else fs.open_input_file(at_path)
            batch = pa.ipc.open_file(self.source).get_batch(0)
            self.arrays = {
                f.name: np.frombuffer(column[0].as_buffer(), f.metadata[b"kind"].decode()) for f, column in zip(batch.schema, batch.columns, strict=True)
            }

    def level(self, name: str) -> MonotoneSequence:
        return MonotoneSequence(*(self.arrays[f"{name} {x}"] for x in ("low", "high", "zeros")), self.arrays[f"{name} bits"][0])


@dataclass
class NgramModel:
    """Where a fitted model's files are, and the sizes its probabilities need."""

    path: str
    parts: int
    word_parts: int
    n_tokens: int
    n_distinct: int
    strength: float

    def counts(self, words: np.ndarray) -> np.ndarray:
        """How often each word stands in the training texts."""
        distinct, back = np.unique(words, return_inverse=True)
        found, part = np.zeros(len(distinct)), _part(distinct, self.word_parts)
        for number in np.unique(part):
            file = _Part(f"{self.path}/words-{number}")
            if not file.missing:
                at = np.flatnonzero(part == number)
                place = file.level("words").find(distinct[at])
                found[at[place >= 0]] = file.arrays["counts"][place[place >= 0]]
        return found[back]

    def log_probabilities(self, words: np.ndarray, count: np.ndarray) -> np.ndarray:
        """log10 of each word's probability after the two before it in its text."""
        chance = (count + 1) / (self.n_tokens + self.n_distinct + 1)
        begins, part, key = _trigrams(words, self.parts)
        # For the trigram that begins at each word: how often its pair occurs, and the third word's share.
        pairs, backoff, share = np.zeros(len(words)), np.ones(len(words)), np.zeros(len(words))
        order = np.argsort(part, kind="stable")
        for number, some in enumerate(np.split(order, np.cumsum(np.bincount(part, minlength=self.parts))[:-1])):
            file = _Part(f"{self.path}/pairs-{number}") if len(some) else None
            if file is None or file.missing:
                continue
            some = some[np.argsort(key[some])]
            place = file.level("pairs").find(key[some] >> np.uint64(FOLLOWER_BITS))
            some, place = some[place >= 0], place[place >= 0]
            at = begins[some]
            backoff[at] = _share(file.arrays["backoff"][place])
            pairs[at] = np.round(self.strength * (1 / backoff[at] - 1))
            inside = key[some] & np.uint64((1 << FOLLOWER_BITS) - 1)
            next_ = file.level("followers").find(place.astype(np.uint64) << np.uint64(FOLLOWER_BITS) | inside)
            share[at[next_ >= 0]] = _share(file.arrays["share"][next_[next_ >= 0]])
        ends = words == END
        second = ~np.concatenate([[True], ends[:-1]])  # there is a word before it in its text
        third = second & ~np.concatenate([[True, True], ends[:-2]])[: len(ends)]
        second, third = np.flatnonzero(second), np.flatnonzero(third)
        chance[second] = (pairs[second - 1] + self.strength * chance[second]) / (count[second - 1] + self.strength)
        chance[third] = share[third - 2] + backoff[third - 2] * chance[third]
        return np.log10(chance)


def fit(docs: DataFrame, text: str = "text", strength: float = 30.0, part_bytes: int = 32 << 20, n_words: int = 2_000_000) -> NgramModel:
    """Counts all texts and writes the model into the shared checkpoint folder.

    Words are what white space parts, with A to Z in lower case; each text ends with an
    end token. A null text is empty. There is a part for every ``part_bytes`` of text, so
    the model grows with the texts while tasks stay as they are. Equal n-grams are added up
    in each task before they are sent, so frequent ones cost little. Without rows, every
    word is unknown."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "ngram-model")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = size // part_bytes + 1
    word_parts = parts // 8 + 1
    texts = docs.select(F.lit(0).alias("key"), F.col(text).alias("text"))
    counted = texts.mapInArrow(_count(parts, word_parts, n_words), "level string, part long, data binary")

    def build(group: pa.Table) -> pa.Table:
        level, number = group["level"][0].as_py(), group["part"][0].as_py()
        keys, counts = _merge(d.as_buffer() for d in group["data"])
        _write(f"{path}/{level}-{number}", _levels(level, keys, counts, strength))
        return pa.table({"level": [level], "tokens": pa.array([int(counts.sum())], pa.int64()), "grams": pa.array([len(keys)], pa.int64())})

    # With a number that grows with the parts, a task builds about one of them.
    counted = counted.repartition(parts + word_parts, "level", "part")
    files = materialize(counted.groupBy("level", "part").applyInArrow(build, "level string, tokens long, grams long"), "ngram-files")
    n = files.where("level = 'words'").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("grams"), F.lit(0))).first()
    return NgramModel(path, parts, word_parts, n[0], n[1], strength)


def score_texts(model: NgramModel, docs: DataFrame, key: str | Column = "doc_id", text: str = "text", n_words: int = 2_000_000) -> DataFrame:
    """For every row its ``key``, n_tokens, n_known (tokens that the training texts hold),
    base_score (log10 probability by single words) and score (by the model).

    A null text is empty and has its end only. Repeated rows are scored each."""
    rows = docs.select((F.col(key) if isinstance(key, str) else key).cast("long").alias("key"), F.col(text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, words in _batches(batches, n_words):
            count = model.counts(words)
            starts = np.concatenate([[0], np.flatnonzero(words == END)[:-1] + 1])
            alone = np.log10((count + 1) / (model.n_tokens + model.n_distinct + 1))
            sums = lambda x: np.add.reduceat(x, starts)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys, pa.int64()), pa.array(np.diff(starts, append=len(words))), pa.array(sums((count > 0).astype(np.int64))),
                pa.array(sums(alone)), pa.array(sums(model.log_probabilities(words, count))),
            ], ["key", "n_tokens", "n_known", "base_score", "score"])

    return rows.mapInArrow(score, "key long, n_tokens long, n_known long, base_score double, score double")
