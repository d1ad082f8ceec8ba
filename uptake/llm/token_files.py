"""Token ids in bit-plane files.

File layout (little-endian): blocks of up to ``BLOCK_IDS`` ids as unsigned 32-bit integers. A block is transposed into 32
bit planes, each compressed with zstandard; planes that are all zero take no bytes. After the blocks come three
compressed columns with a value per document (id, whether the id is present, number of tokens), then the chunk index
as JSON (per block its offset, number of ids and plane sizes; the columns' offsets and sizes), then the index's length
in 8 bytes and the mark ``BPIDS001``.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .staging import qualified, returning_memory

BLOCK_IDS = 65_536
MARK = b"BPIDS001"
CACHED_WORDS = 600_000
WORDS_A_CALL = 100
MARK_BETWEEN = "½"  # rare in texts
_DOCUMENT_COLUMNS = (("id", "<i8"), ("has_id", "u1"), ("n_tokens", "<i8"))


def pack_block(ids: np.ndarray) -> list[bytes]:
    """The compressed bit planes of a block, lowest bit first."""
    used = (int(ids.max(initial=0)).bit_length() + 7) // 8
    columns = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :used].T)
    press = zstandard.ZstdCompressor(level=3).compress
    planes = [np.packbits(column & np.uint8(1 << bit)) for column in columns for bit in range(8)]
    return [press(plane.tobytes()) if plane.any() else b"" for plane in planes] + [b""] * (32 - len(planes))


def unpack_block(planes: list[bytes], n_ids: int) -> np.ndarray:
    columns, unpress = np.zeros((4, n_ids), dtype=np.uint8), zstandard.ZstdDecompressor().decompress
    for bit, plane in enumerate(planes):
        if plane:
            columns[bit // 8] |= np.unpackbits(np.frombuffer(unpress(plane), np.uint8), count=n_ids) << np.uint8(bit % 8)
    return np.ascontiguousarray(columns.T).view("<u4").ravel()


class IdWriter:
    """Writes documents' ids to an open binary stream, a block at a time."""

    def __init__(self, out):
        self.out, self.at, self.blocks = out, 0, []
        self.waiting, self.n_waiting = [], 0
        self.documents = {name: [] for name, _ in _DOCUMENT_COLUMNS}

    def _put(self, data: bytes) -> int:
        self.out.write(data)
        self.at += len(data)
        return len(data)

    def _block(self, ids: np.ndarray) -> None:
        start = self.at
        self.blocks.append([start, len(ids), [self._put(p) for p in pack_block(ids)]])

    def add(self, ids: np.ndarray, doc_ids: list[int | None], lengths: np.ndarray) -> None:
        """Append documents: their ids end to end, and each one's identifier and number of ids."""
        self.documents["id"].append(np.array([d or 0 for d in doc_ids], "<i8"))
        self.documents["has_id"].append(np.array([d is not None for d in doc_ids], "u1"))
        self.documents["n_tokens"].append(lengths.astype("<i8"))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            ids = np.concatenate(self.waiting)
            full = len(ids) // BLOCK_IDS * BLOCK_IDS
            for i in range(0, full, BLOCK_IDS):
                self._block(ids[i:i + BLOCK_IDS])
            self.waiting, self.n_waiting = [ids[full:]], len(ids) - full

    def finish(self) -> tuple[int, int]:
        """Write what remains and the index; returns the numbers of documents and ids."""
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        columns = {}
        for name, kind in _DOCUMENT_COLUMNS:
            values = np.concatenate([np.zeros(0, kind), *self.documents[name]])
            columns[name] = [self.at, self._put(zstandard.compress(values.tobytes()))]
        index = json.dumps({"blocks": self.blocks, "documents": columns}).encode()
        self._put(index + len(index).to_bytes(8, "little") + MARK)
        return len(values), sum(b[1] for b in self.blocks)


class IdReader:
    """Reads a file of :class:`IdWriter` from a seekable stream."""

    def __init__(self, source, size: int):
        source.seek(size - 16)
        tail = source.read(16)
        if tail[8:] != MARK:
            raise ValueError("not a token file, or one that wasn't finished")
        length = int.from_bytes(tail[:8], "little")
        source.seek(size - 16 - length)
        self.source, self.index = source, json.loads(source.read(length))

    def documents(self) -> dict[str, np.ndarray]:
        out = {}
        for name, kind in _DOCUMENT_COLUMNS:
            at, size = self.index["documents"][name]
            self.source.seek(at)
            out[name] = np.frombuffer(zstandard.decompress(self.source.read(size)), kind)
        return out

    def blocks(self) -> Iterator[np.ndarray]:
        for at, n_ids, sizes in self.index["blocks"]:
            self.source.seek(at)
            yield unpack_block([self.source.read(s) if s else b"" for s in sizes], n_ids)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space, each different word once.

    If the tokenizer also ignores the case of A-Z and cuts words before punctuation, texts are folded and cut that way
    first, which leaves fewer different words. Texts with one of its special strings or with combining marks stay as they are.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.as_is = "|".join([r"[\x{0300}-\x{036F}]", *special])
        probes = [f"{word}{mark}{end}" for word in ("Ab", "NASA", "it's", "x1y") for mark in ".,;:!?" for end in ("", "c", "7", ".)", "'s")]
        self.plain = self._ids(probes) == self._ids(self._plainer(pa.array(probes, pa.large_string())).to_pylist())
        self.mark_id = self._ids([MARK_BETWEEN])[0]
        self.places: dict[str, int] = {}
        self.starts, self.lengths, self.uses = (np.zeros(0, np.int64) for _ in range(3))
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plainer(self, texts: pa.Array) -> pa.Array:
        cut = pc.replace_substring_regex(texts, "([A-Za-z])([.,;:!?])", r"\1 \2")  # first: ascii_lower garbles slices
        return pc.if_else(pc.match_substring_regex(texts, self.as_is, ignore_case=True), texts, pc.ascii_lower(cut))

    def _forget(self) -> None:
        """Keep the words that came up again since the last time, half of ``CACHED_WORDS`` at most."""
        often = np.argsort(-self.uses, kind="stable")[:CACHED_WORDS // 2]
        kept = np.sort(often[self.uses[often] > 1])
        words, lengths = list(self.places), self.lengths[kept]
        self.places = {words[i]: n for n, i in enumerate(kept)}
        starts = np.cumsum(lengths) - lengths
        self.ids = self.ids[np.repeat(self.starts[kept] - starts, lengths) + np.arange(lengths.sum())]
        self.starts, self.lengths, self.uses = starts, lengths, np.ones(len(kept), np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and the number of ids of each.

        A call of the tokenizer takes many words with a mark behind each. Where its id doesn't come up exactly once for
        each word, those words are encoded one by one.
        """
        groups = [words[at:at + WORDS_A_CALL] for at in range(0, len(words), WORDS_A_CALL)]
        ids, lengths = [], []
        for some, found in zip(groups, self._ids([f" {MARK_BETWEEN} ".join([*some, ""]) for some in groups])):
            found = np.array(found, np.uint32)
            ends = np.flatnonzero(found == self.mark_id[0]) if len(self.mark_id) == 1 else []
            if len(ends) == len(some):
                ids.append(np.delete(found, ends))
                lengths.append(np.diff(ends, prepend=-1) - 1)
            else:
                each = self._ids(some)
                ids.append(np.fromiter(chain.from_iterable(each), np.uint32))
                lengths.append(np.fromiter(map(len, each), np.int64))
        return np.concatenate(ids), np.concatenate(lengths)

    def _learn(self, words: list[str]) -> None:
        ids, lengths = self._encode_words(words)
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])
        self.ids = np.concatenate([self.ids, ids])

    def _find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The place of every word among the known ones, and each text's bounds in that list."""
        texts = texts.fill_null("").cast(pa.large_string())
        words = pc.ascii_split_whitespace(self._plainer(texts) if self.plain else texts)
        per_text = words.value_lengths().to_numpy()
        coded = words.flatten().dictionary_encode()
        size = len(coded.dictionary)
        lines = pc.binary_join(pa.ListArray.from_arrays([0, size], coded.dictionary), pa.scalar("\n", pa.large_string()))
        known = lines[0].as_py().split("\n")[:size]  # much faster than to_pylist
        if len(self.places) > CACHED_WORDS:
            self._forget()
        places = np.fromiter(map(self.places.get, known, repeat(-1)), np.int64, size)
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = np.arange(len(self.places), len(self.places) + len(new))
            self._learn([known[i] for i in new])
        self.uses[places] += 1
        return places[coded.indices.to_numpy()], np.append(0, np.cumsum(per_text))

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of every text."""
        places, bounds = self._find(texts)
        return np.diff(np.append(0, np.cumsum(self.lengths[places]))[bounds])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the number of ids of every text."""
        places, bounds = self._find(texts)
        lengths = self.lengths[places]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[places] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.diff(np.append(0, ends)[bounds])


_encoders: dict[str, WordEncoder] = {}


def _token_counts(texts: pa.Array, tokenizer_file: str) -> pa.Array:
    """Found by name in a worker process, so that its later tasks know the words of earlier ones."""
    encoder = _encoders.get(tokenizer_file) or _encoders.setdefault(tokenizer_file, WordEncoder(tokenizer_file))
    slices = returning_memory(texts.slice(at, 2000) for at in range(0, len(texts), 2000))
    return pa.array(np.concatenate([np.zeros(0, np.int64), *map(encoder.count, slices)]))


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of each text, 0 for NULL; the tokenizer must split at white space first, as in :func:`write_token_files`."""
    @F.arrow_udf(returnType=T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        return _token_counts(texts, tokenizer_file)

    return count(text)


def _with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> np.ndarray:
    return np.insert(ids, np.cumsum(lengths), np.uint32(end_id))


def _text_slices(batches: Iterator[pa.RecordBatch], size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of batches with up to ``size`` bytes of text in their second column, or a single row."""
    for b in batches:
        ends = np.cumsum(pc.binary_length(b.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < b.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield b.slice(at, to - at)
            at = to


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, int, int]]:
    """Encode every text, append ``end_id`` and write all ids in ascending order of document id.

    Each task writes one range of documents to a new file in ``folder`` (a path or URI that all machines reach) and
    reports it only when it is complete, so a repeated task leaves at most an unlisted file. Returns (path, documents,
    ids) in document order, a row per file. NULL texts are empty: they get the end id alone. Rows without an id
    come first; rows with equal ids stay together. Texts are encoded whole. An empty table writes no file.

    The tokenizer must split at white space before anything else, as word-level byte-pair encodings do.
    """
    target = qualified(docs.sparkSession, folder)

    def write(batches):
        encoder = _encoders.get(tokenizer_file) or _encoders.setdefault(tokenizer_file, WordEncoder(tokenizer_file))
        store, root = fs.FileSystem.from_uri(target)
        path, writer, first = f"{root}/{uuid.uuid4().hex}.ids", None, None
        for b in _text_slices(returning_memory(batches)):
            if not b.num_rows:
                continue
            if writer is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(path)
                writer, first = IdWriter(out), b.column(0)[0].as_py()
            ids, lengths = encoder.encode(b.column(1))
            writer.add(_with_end(ids, lengths, end_id), b.column(0).to_pylist(), lengths + 1)
        if writer is not None:
            n_docs, n_ids = writer.finish()
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "first": first, "n_docs": n_docs, "n_ids": n_ids}], pa.schema([("path", pa.string()), ("first", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    rows = rows.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first())
    files = rows.mapInArrow(write, "path string, first long, n_docs long, n_ids long").collect()
    return [(r.path, r.n_docs, r.n_ids) for r in sorted(files, key=lambda r: (r.first is not None, r.first or 0))]


def read_token_files(spark, folder: str, files: list[tuple[str, int, int]]) -> DataFrame:
    """A row per document of the listed files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    target = qualified(spark, folder)

    def read(batches):
        store = fs.FileSystem.from_uri(target)[0]
        for b in batches:
            for path, start in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                with store.open_input_file(path) as source:
                    reader = IdReader(source, source.size())
                    documents = reader.documents()
                    lengths = documents["n_tokens"]
                    ends = np.cumsum(lengths)
                    sums, at, doc, crc = np.zeros(len(lengths), np.int64), 0, 0, 0
                    for ids in reader.blocks():
                        raw, first = memoryview(ids.tobytes()), at
                        at += len(ids)
                        while doc < len(ends) and ends[doc] <= at:
                            sums[doc] = zlib.crc32(raw[4 * max(0, ends[doc] - lengths[doc] - first):4 * (ends[doc] - first)], crc)
                            doc, crc = doc + 1, 0
                        if doc < len(ends):
                            crc = zlib.crc32(raw[4 * max(0, ends[doc] - lengths[doc] - first):], crc)
                ids = pa.array(documents["id"], mask=documents["has_id"] == 0)
                yield pa.RecordBatch.from_arrays([ids, pa.array(start + ends - lengths), pa.array(lengths), pa.array(sums)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    starts, at = [], 0
    for path, _, n_ids in files:
        starts.append((path, at))
        at += n_ids
    listed = spark.createDataFrame(starts, "path string, start long").repartition(max(1, len(starts)))
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
