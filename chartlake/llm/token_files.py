"""Token ids in Arrow files of equal-length sequences.

Documents are sorted by id and their token ids laid end to end. Each file of
the Arrow IPC file format holds a run of whole documents, cut into sequences of
one length, as fixed-size lists: ``ids``, ``mask`` (false for the padding after
the file's last document) and ``ends`` (true at a document's last id). Buffers
are stored as they are used, so a memory-mapped file gives any sequence without
a copy. The variable-length column ``doc_ids`` names the documents that end in
each sequence.

A task writes its file under a name of its own; the table of files that Spark
commits (``files``) says which ones count, so files of lost attempts don't.
"""

from __future__ import annotations

import os
import re
import unicodedata
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.llm.shared_files import filesystem
from chartlake.session import materialize

FILE_SCHEMA = "part int, path string, n_docs long, n_tokens long"
SPAN_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
#: Letters that end in a combining mark once they are composed and lower-cased, such as a
#: capital dotted I. The tokenizer joins the mark and the punctuation after it.
MARKED = "".join(
    c for c in map(chr, range(0x10000))
    if c.isalpha() and unicodedata.category(unicodedata.normalize("NFC", c).lower()[-1])[0] == "M"
)
#: Punctuation that the tokenizer parts from the letter or digit before it.
AFTER_LETTER = re.compile(rf"(?<=[^\W_{MARKED}])[.,;:!?]")
#: Texts whose ids differ from those of their words if spaces, capitals or punctuation matter to a tokenizer.
PROBES = ["Two  words, one's own.\n\n\tThen 3.5% (more) of İ. x", " a-b_c; naïve 日本語! http://a.b/c?d=E  ", "The the THE tHe. The", "x"]
#: New words that are encoded as one text. Memory that the tokenizer needs for long texts isn't given back afterwards.
WORDS_AT_ONCE = 8192


class Encoder:
    """Encodes texts as the tokenizer encodes them whole.

    A tokenizer that lower-cases, splits letters from punctuation and never joins what
    a space separates gets each distinct word once, and its ids are remembered. When there
    are ``max_words``, further ones are forgotten after their batch; common words come
    early. Any other tokenizer, as ``PROBES`` tell, gets whole texts."""

    def __init__(self, tokenizer_json: str, max_words: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.max_words = Tokenizer.from_str(tokenizer_json), max_words
        self.mark = self.tokenizer.encode("\0", add_special_tokens=False).ids
        self.number: defaultdict[str, int] = defaultdict(count().__next__)  # a new word gets the next number
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.by_word = all(map(np.array_equal, self.encode_words(PROBES), self.encode_whole(PROBES)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each text has."""
        return self.encode_words(texts) if self.by_word else self.encode_whole(texts)

    def encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([*found, self.ids[:0]]), np.array([len(x) for x in found], np.int64)

    def learn(self, words: list[str]) -> None:
        """Adds the ids of new words. They are encoded as one text with NUL characters
        between them, which is faster than one by one."""
        line = " \0 ".join([*words, ""])
        if len(self.mark) == 1 and line.count("\0") == len(words):
            found = np.array(self.tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids, np.uint32)
            is_mark = found == self.mark[0]
            ends, found = np.flatnonzero(is_mark) - np.arange(len(words)), found[~is_mark]
        else:
            each = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            ends, found = np.cumsum([len(x) for x in each]), np.array([i for x in each for i in x], np.uint32)
        self.starts = np.append(self.starts, self.starts[-1] + ends)
        self.ids = np.append(self.ids, found)

    def encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split, before = [AFTER_LETTER.sub(r" \g<0>", t.replace("\n", " ")).split(" ") for t in texts], len(self.number)
        rows = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        if new := len(self.number) - before:
            words = list(islice(reversed(self.number), new))[::-1]
            for i in range(0, new, WORDS_AT_ONCE):
                self.learn(words[i : i + WORDS_AT_ONCE])
        lengths = self.starts[rows + 1] - self.starts[rows]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(upto[-1]) + np.repeat(self.starts[rows] - upto[:-1], lengths)
        found = self.ids[at]
        if len(self.number) > self.max_words:
            self.forget(before)
        return found, np.diff(upto[np.concatenate([[0], np.cumsum([len(x) for x in split])])])

    def forget(self, kept: int) -> None:
        """Forgets all but the first ``kept`` words."""
        while len(self.number) > kept:
            self.number.popitem()  # the last one added
        self.number.default_factory = count(len(self.number)).__next__
        self.starts = self.starts[: len(self.number) + 1]
        self.ids = self.ids[: self.starts[-1]]

    def shrink(self, kept: int) -> None:
        """Forgets all but the first ``kept`` words and frees the memory of the others."""
        if len(self.number) > kept:
            self.forget(kept)
            self.number = defaultdict(self.number.default_factory, self.number.items())
            self.starts, self.ids = self.starts.copy(), self.ids.copy()


_encoders: dict[int, Encoder] = {}  # lives as long as the worker process, over many tasks


def _encoder(tokenizer_json: str, max_words: int) -> Encoder:
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = Encoder(tokenizer_json)
    _encoders[key].max_words = max_words
    return _encoders[key]


def _slices(texts: pa.Array, chars: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in lists of about ``chars`` characters; null is an empty text."""
    some, n = [], 0
    for x in texts:
        some.append(x.as_py() or "")
        n += len(some[-1])
        if n >= chars:
            yield some
            some, n = [], 0
    if some:
        yield some


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, length: int = 2048, end_id: int = 1,
    text: str | Column = "text", doc_id: str | Column = "doc_id", max_words: int = 1_500_000,
    kept_words: int | None = None,
) -> DataFrame:
    """Writes every text's ids, each followed by ``end_id``, in ascending order of
    ``doc_id``, and returns the table of files (part, path, n_docs, n_tokens).

    A null text is empty and has the end id only. Rows without an id come first;
    rows that share an id stand in the order of their texts. ``path`` is a new
    folder that all executors reach. Without rows, no file is written. Each worker
    remembers the ids of up to ``max_words`` words; fewer take less memory and more time.
    Workers outlive their tasks, and so do these words, unless ``kept_words`` says how many
    stay after each task. The memory of the others is free for later jobs of the session."""
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    docs = docs.select(as_column(doc_id).cast("long").alias("doc_id"), as_column(text).alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(shared.value, max_words), TaskContext.get().partitionId()
        small = encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16
        schema = pa.schema([
            ("ids", pa.list_(pa.uint16() if small else pa.uint32(), length)), ("mask", pa.list_(pa.bool_(), length)),
            ("ends", pa.list_(pa.bool_(), length)), ("doc_ids", pa.list_(pa.int64())),
        ])
        kind = np.uint16 if small else np.uint32
        name = f"{path}/part-{part:05d}-{uuid.uuid4().hex}.arrow"
        fs, at_path = filesystem(name)
        fs.create_dir(os.path.dirname(at_path), recursive=True)
        writer = sink = None
        n_docs = n_tokens = 0
        ids, ends, names = np.zeros(0, kind), np.zeros(0, bool), np.zeros(0, object)

        def put(n: int) -> None:
            """Writes the first n sequences that wait; the last may need padding."""
            nonlocal ids, ends, names
            real = min(len(ids), n * length)
            pad = n * length - real
            at = np.flatnonzero(ends[:real]) // length
            offsets = np.searchsorted(at, np.arange(n + 1)).astype(np.int32)
            flat = lambda x, t: pa.FixedSizeListArray.from_arrays(pa.array(x, t), length)
            writer.write_batch(pa.record_batch([
                flat(np.concatenate([ids[:real], np.zeros(pad, kind)]), schema.field("ids").type.value_type),
                flat(np.arange(n * length) < real, pa.bool_()),
                flat(np.concatenate([ends[:real], np.zeros(pad, bool)]), pa.bool_()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(list(names[: len(at)]), pa.int64())),
            ], schema=schema))
            ids, ends, names = ids[real:], ends[real:], names[len(at):]

        for batch in batches:
            row = 0
            for texts in _slices(batch.column("text")):
                if writer is None:
                    sink = fs.open_output_stream(at_path, compression=None)
                    writer = pa.ipc.new_file(sink, schema)
                found, counts = encoder.encode(texts)
                last = np.cumsum(counts + 1) - 1
                more = np.full(len(found) + len(texts), end_id, kind)
                is_end = np.zeros(len(more), bool)
                is_end[last] = True
                more[~is_end] = found
                ids, ends = np.concatenate([ids, more]), np.concatenate([ends, is_end])
                own = np.array(batch.column("doc_id").slice(row, len(texts)).to_pylist(), object)
                names = np.concatenate([names, own])
                row, n_docs, n_tokens = row + len(texts), n_docs + len(texts), n_tokens + len(more)
                if len(ids) >= length:
                    put(len(ids) // length)
        if writer is not None:
            if len(ids):
                put(1)
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": name, "n_docs": n_docs, "n_tokens": n_tokens}], pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))
        if kept_words is not None:
            encoder.shrink(kept_words)

    return materialize(ordered.mapInArrow(write, FILE_SCHEMA), "token-files")


def read_sequence(path: str, index: int) -> dict:
    """One sequence of a file by its number, as numpy arrays; ``ids`` is a view
    of the mapped file."""
    with pa.memory_map(path) as source:
        reader, at = pa.ipc.open_file(source), index
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            if at < batch.num_rows:
                return {c: batch.column(c)[at].values.to_numpy(zero_copy_only=c == "ids") for c in ("ids", "mask", "ends")}
            at -= batch.num_rows
    raise IndexError(index)


def read_documents(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Each document as the files hold it: doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32 (of its ids as little-endian 32-bit
    integers, the end id included)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            fs, at_path = filesystem(file["path"])
            with fs.open_input_file(at_path) as source:
                reader, crc, held, at = pa.ipc.open_file(source), 0, 0, file["base"]
                for i in range(reader.num_record_batches):
                    batch = reader.get_batch(i)
                    ids = batch.column("ids").flatten().to_numpy().astype("<u4")
                    ends = np.flatnonzero(batch.column("ends").flatten().to_numpy(zero_copy_only=False)) + 1
                    real = int(batch.column("mask").flatten().to_numpy(zero_copy_only=False).sum())
                    rows, begin = [], 0
                    for doc_id, end in zip(batch.column("doc_ids").flatten().to_pylist(), ends.tolist(), strict=True):
                        n = held + end - begin
                        rows.append((doc_id, at, n, zlib.crc32(ids[begin:end], crc)))
                        at, begin, crc, held = at + n, end, 0, 0
                    crc, held = zlib.crc32(ids[begin:real], crc), held + real - begin
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 4)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    # With a number, small rows that stand for large files aren't put into one task.
    return placed.repartitionByRange(max(files.count(), 1), "base").mapInArrow(read, SPAN_SCHEMA)
