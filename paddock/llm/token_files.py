"""Token ids of whole texts as flat binary files with document offsets.

Documents are dealt into ranges of their id. Each task writes the ids of its range as one flat
file of little-endian unsigned integers, 16 bits wide if all ids of the vocabulary fit, else 32, and beside it the documents' end offsets and
ids as 64-bit integers. A prefix sum over the files' token counts gives the position of each
file in the whole corpus, so nothing but a small manifest has to know more than its own part.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.byte_pairs import byte_symbols
from paddock.llm.storage import stored
from paddock.sources.tables import new_work_dir

# Bytes of the pieces that a worker remembers before it forgets those it does not need, with what each takes besides its text.
MEMO_BYTES = 60_000_000
PIECE_BYTES = 180
# Bytes of text whose pieces are looked up together, and new words that are encoded at a time.
SLICE_BYTES = 5_000_000
NEW_WORDS = 20_000
NULL_ID = np.iinfo(np.int64).min
# A space between two characters that are no white space always begins a word of the vocabulary.
_WORD_START = re.compile(r" (?<=\S )(?=\S)")
# So does punctuation behind a letter or digit.
_WORD_END = r"([\pL\pN])([!-/:-@\[-`{-~])"
# White space whose runs the vocabulary does not simply split at every space and line end.
_ODD_SPACE = ["  ", " \n", "\n ", "\n\n\n", *"\t\v\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B))]


def cut_pieces(text: str) -> str:
    """``text``, which has no NUL, with a NUL wherever a space or line end surely parts words of the vocabulary."""
    ended = text + "\n"
    if any(map(ended.__contains__, _ODD_SPACE)):
        return _WORD_START.sub("\0 ", text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0")


def id_type(vocabulary: int) -> np.dtype:
    """Narrowest unsigned type that holds all ids of a vocabulary of that size."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def held_bytes(memo: dict[str, bytes]) -> int:
    return PIECE_BYTES * len(memo) + 2 * sum(map(len, memo)) + sum(map(len, memo.values()))


class PieceEncoder:
    """Encodes texts with the tokenizers library, once for each word.

    A byte-level vocabulary splits a text before every single space, whatever stands around it, and
    between a letter or digit and the punctuation behind it, so the ids of a text are those of its
    words in a row. Texts with a special token or a NUL are encoded whole. Arrow finds the different
    pieces of many texts and puts their ids in the places of the pieces.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core; threads of the library's own cost each worker time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The merges alone, for words spelled in the vocabulary's characters. The byte 255 ends each
        # word: no UTF-8 text has it, so the vocabulary never merges it with another.
        self.merges = Tokenizer(self.tokenizer.model)
        symbols = byte_symbols()
        self.symbols = dict(enumerate(symbols)) | {ord("\n"): symbols[255]}
        self.mark = self.tokenizer.token_to_id(symbols[255])
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.code = id_type(self.tokenizer.get_vocab_size()).char
        self.memo: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned integers of the vocabulary's ``id_type``."""
        whole = [i for i, t in enumerate(texts) if "\0" in t or any(s in t for s in self.special)]
        cut = list(map(cut_pieces, texts))
        for i in whole:
            cut[i] = ""
        pieces = pc.split_pattern(pc.replace_substring_regex(pa.array(cut, pa.large_string()), _WORD_END, "\\1\0\\2"), "\0")
        found = pieces.flatten().dictionary_encode()
        ids = pa.array(self._piece_ids(found.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(found.indices)
        _, ends, data = ids.buffers()
        text_ends = np.frombuffer(ends, np.int64)[pieces.offsets].tolist()
        coded = [data[a:b].to_pybytes() for a, b in zip(text_ends, text_ends[1:])]
        for i in whole:
            [coded[i]] = self._encode_each([texts[i]])
        return coded

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of each of these different pieces."""
        if self.held > MEMO_BYTES:
            self.memo = {p: self.memo[p] for p in pieces if p in self.memo}
            self.held = held_bytes(self.memo)
        new = [p for p in pieces if p not in self.memo]
        words = [p for p in new if p.isalpha() or (p[:1] == " " and p[1:].isalpha())]
        other = list(set(new).difference(words))
        got = dict(zip(other, self._encode_each(other)))
        for at in range(0, len(words), NEW_WORDS):
            part = words[at : at + NEW_WORDS]
            got.update(zip(part, self._encode_words(part)))
        self.memo.update(got)
        self.held += held_bytes(got)
        return list(map(self.memo.__getitem__, pieces))

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        coded: list[bytes] = []
        for at in range(0, len(texts), 1_000):
            got = self.tokenizer.encode_batch_fast(texts[at : at + 1_000], add_special_tokens=False)
            coded += [np.array(g.ids, f"<{self.code}").tobytes() for g in got]
        return coded

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words of letters alone, with or without a space before them, many as one text."""
        lines = ["\n".join([*words[at : at + 100], ""]).encode() for at in range(0, len(words), 100)]
        coded = self.merges.encode_batch_fast([x.decode("latin-1").translate(self.symbols) for x in lines], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(c.ids for c in coded), f"<{self.code}")
        ends = np.flatnonzero(ids == self.mark)
        data, width = ids.tobytes(), ids.itemsize
        starts = np.r_[0, ends[:-1] + 1] * width
        return [data[a:b] for a, b in zip(starts.tolist(), (ends * width).tolist())]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this Python worker, which keeps its words from one task to the next."""
    return PieceEncoder(tokenizer_json)


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with some ``SLICE_BYTES`` of text (its second column) each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, stop - start)


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the ids under ``folder``.

    Documents lie in ascending order of ``key`` (a long; NULL first), equal keys in order of a
    hash of their text. A NULL text counts as empty, so it has the end id alone. Returns the
    manifest, one row per file: ``file``, ``width`` (bytes of an id), ``n_docs``, ``n_tokens`` and ``base``,
    the number of ids in all files before it. A file set is named by the task attempt that wrote it, and only sets
    of attempts that ended well are in the manifest, so repeated tasks do no harm. ``folder`` is a
    URI or path that all executors reach.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name, docs_in, ids_in, first = None, uuid.uuid4().hex, 0, 0, None
        store, root = file_store(folder)
        streams = []
        for batch in batches:
            if encoder is None:
                encoder = worker_encoder(spec.value)
                width = np.dtype(encoder.code).itemsize
                end = np.array([end_id], encoder.code).tobytes()
                streams = [store.open_output_stream(f"{root}/{name}.{kind}") for kind in ("ids", "ends", "docs")]
            for part in text_slices(batch):
                coded = [c + end for c in encoder.encode([t or "" for t in part.column(1).to_pylist()])]
                keys = np.array([NULL_ID if k is None else k for k in part.column(0).to_pylist()], "<i8")
                ends = ids_in + np.cumsum([len(c) // width for c in coded])
                first = int(keys[0]) if first is None else first
                docs_in, ids_in = docs_in + len(coded), int(ends[-1])
                for stream, data in zip(streams, (b"".join(coded), ends.astype("<i8").tobytes(), keys.tobytes())):
                    stream.write(data)
        for stream in streams:
            stream.close()
        if docs_in:
            yield pa.RecordBatch.from_pydict({"part": [part_number()], "file": [name], "width": [width], "n_docs": [docs_in], "n_tokens": [ids_in]})

    store, root = file_store(folder)
    store.create_dir(root, recursive=True)
    order = [F.col("k"), F.xxhash64("t")]
    rows = docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    files = stored(placed.mapInArrow(write, "part long, file string, width long, n_docs long, n_tokens long"), "token-manifest")
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("base", F.coalesce(before, F.lit(0)))


def part_number() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def file_store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or an absolute path."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def read_token_files(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """Read the documents of a file set back: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` (checksum of its ids as 32-bit integers).

    Local and mounted files are memory-mapped; other stores are read a file at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends, keys = (_opened(store, f"{root}/{row['file']}.{kind}") for kind in ("ids", "ends", "docs"))
                ends, keys, ids = np.frombuffer(ends, "<i8"), np.frombuffer(keys, "<i8"), np.frombuffer(ids, f"<u{row['width']}")
                for at in range(0, len(keys), 10_000):
                    stop = ends[at : at + 10_000]
                    start = np.r_[ends[at - 1] if at else 0, stop[:-1]]
                    own = keys[at : at + 10_000]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(own, mask=own == NULL_ID),
                            pa.array(start + row["base"]),
                            pa.array(stop - start),
                            pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(start.tolist(), stop.tolist())], pa.int64()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    # One file a task: its size is that of a shuffle partition of documents.
    files = manifest.select("file", "width", "base").repartition(F.col("file"))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _opened(store: fs.FileSystem, path: str) -> memoryview:
    if isinstance(store, fs.LocalFileSystem):
        return memoryview(pa.memory_map(path).read_buffer())
    with store.open_input_file(path) as f:
        return memoryview(f.read_buffer())


def token_file_index(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` as token files in the cluster's shared folder and read their index back."""
    folder = new_work_dir(docs.sparkSession, "tokens")
    return read_token_files(docs.sparkSession, write_token_files(docs, tokenizer, folder, end_id), folder)
