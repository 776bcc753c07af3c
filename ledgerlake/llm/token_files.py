"""Token-id files of independent zstandard frames.

A file holds one zstandard frame for each document, its token ids as little-endian
unsigned 32-bit integers, then two skippable frames that any zstandard reader passes
over: the documents' ids and id counts, and the seek table of the public seekable
format (each frame's compressed and plain size and a checksum of its content). A reader
takes the seek table from the end of the file and decompresses only the frames it wants.
"""

from __future__ import annotations

import functools
import os
import re
import string
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ledgerlake.llm.frames import checkpointed, shuffle_partitions, text_or_empty

SKIPPABLE = 0x184D2A5E  # magic number of the seek table's frame
DOCUMENTS = 0x184D2A50  # of the frame with the documents' ids
SEEKABLE = 0x8F92EAB1  # last four bytes of a seekable file
CHECKSUMS = 0x80  # descriptor bit: entries have checksums
MARK = "\x01"  # stands between words that are encoded in one go
NO_ID = -(2**63)  # stands for a null document id
# Common words are Latin letters, then perhaps signs. The apostrophe can belong to either.
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
SIGNS = string.punctuation.replace("'", "")
COMMON_WORD = re.compile(f"([{LETTERS}]+)([{re.escape(SIGNS)}]*)")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class WordTokenizer:
    """Encodes texts with a tokenizers file whose tokens never cross white space.

    Words between spaces are encoded once and remembered; `words_kept` bounds that
    memory and doesn't change results. If the tokenizer parts letters from signs and
    ignores case, common words are put together from those two parts.
    """

    def __init__(self, content: str, words_kept: int = 1_200_000):
        self.tokenizer = Tokenizer.from_str(content)
        self.words: dict[str, bytes] = {"": b""}
        self.words_kept = words_kept
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.letters_only = self._without_preparation()

    def _without_preparation(self) -> Tokenizer | None:
        """The same model for lower-case letters, which need none of the first steps.

        None if this tokenizer's own steps do anything else to letters and signs.
        """
        plain = Tokenizer(self.tokenizer.model)
        split = pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        plain.pre_tokenizer = pre_tokenizers.Sequence(list(split))
        first, before = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        probe = f"{LETTERS}{SIGNS}\n{LETTERS}"
        prepared = f"{LETTERS}{SIGNS} {LETTERS}".lower()
        if first is None or before is None or first.normalize_str(probe) != prepared:
            return None
        pieces = [piece for piece, _ in before.pre_tokenize_str(prepared)]
        parted = [piece for piece, _ in plain.pre_tokenizer.pre_tokenize_str(f"{LETTERS} {SIGNS} {LETTERS}".lower())]
        same_mark = plain.encode(MARK, add_special_tokens=False).ids == self.mark
        return plain if pieces == parted and same_mark else None

    def _learn(self, tokenizer: Tokenizer, words: list[str]) -> None:
        """Encode words in one go, with marks between them."""
        if not words:
            return
        text = f" {MARK} ".join(words)
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.append(np.flatnonzero(ids == self.mark[0]), len(ids)) * 4
        content, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self.words[word] = content[start:end]
            start = end + 4

    def _learn_all(self, new: set[str]) -> None:
        known, common, letters, others = self.words, [], set(), set()
        for word in new:
            if MARK in word or len(self.mark) != 1:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                known[word] = np.array(ids, "<u4").tobytes()
            elif self.letters_only and (parts := COMMON_WORD.fullmatch(word)):
                start, end = parts[1].lower(), parts[2]
                common.append((word, start, end))
                if start not in known:
                    letters.add(start)
                if end not in known:
                    others.add(end)
            else:
                others.add(word)
        self._learn(self.letters_only, list(letters))
        self._learn(self.tokenizer, list(others))
        for word, start, end in common:
            known[word] = known[start] + known[end]

    def encode(self, text: str) -> bytes:
        if self.letters_only:  # for it a line's end is like a space
            text = text.replace("\n", " ")
        words = text.split(" ")
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            if len(self.words) > self.words_kept:
                self.words = {"": b""}
            self._learn_all(set(words).difference(self.words))
            return b"".join(map(self.words.__getitem__, words))


@functools.lru_cache(maxsize=2)
def _word_tokenizer(content: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel part
    return WordTokenizer(content)


class TokenFileWriter:
    """Writes documents' token ids to an open binary file."""

    def __init__(self, out):
        self.out, self.doc_ids, self.counts, self.entries = out, [], [], []
        self.compress = zstandard.ZstdCompressor(level=1).compress

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compress(ids)
        self.out.write(frame)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.counts.append(len(ids) // 4)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def close(self) -> None:
        index = np.array(self.doc_ids, "<i8").tobytes() + np.array(self.counts, "<u8").tobytes()
        table = np.array(self.entries, "<u4").tobytes() + struct.pack("<IBI", len(self.entries), CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", DOCUMENTS, len(index)) + index)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class TokenFile:
    """Reads documents from a token-id file without decompressing the others."""

    def __init__(self, path: str):
        system, inner = file_system(path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self._bytes(size - 9, 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = size - 9 - 12 * count
        self.entries = np.frombuffer(self._bytes(table, 12 * count), "<u4").reshape(-1, 3)
        index = self._bytes(table - 8 - 16 * count, 16 * count)
        self.doc_ids = np.frombuffer(index[: 8 * count], "<i8")
        self.counts = np.frombuffer(index[8 * count :], "<u8").astype("int64")
        self.offsets = np.concatenate([[0], np.cumsum(self.entries[:, 0], dtype="int64")])
        self.decompress = zstandard.ZstdDecompressor().decompress

    def _bytes(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def frame(self, at: int) -> bytes:
        """Token ids of the document at place `at`, checked against its checksum."""
        size, plain, checksum = map(int, self.entries[at])
        ids = self.decompress(self._bytes(int(self.offsets[at]), size), max_output_size=plain) if plain else b""
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {at} is damaged")
        return ids

    def ids(self, doc_id: int) -> np.ndarray:
        """Token ids of one document."""
        return np.frombuffer(self.frame(int(np.flatnonzero(self.doc_ids == doc_id)[0])), "<u4")


def _write_part(folder: str, tokenizer: str, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end, writer, path = _word_tokenizer(tokenizer), struct.pack("<I", end_id), None, None
        for batch in batches:
            if batch.num_rows and writer is None:
                # A name of its own for each attempt: a repeated task never meets an old file.
                path = f"{folder}/{uuid.uuid4().hex}.zst"
                system, inner = file_system(path)
                system.create_dir(os.path.dirname(inner), recursive=True)
                writer = TokenFileWriter(system.open_output_stream(inner, compression=None))
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                writer.add(doc_id.as_py(), own.encode(text.as_py()) + end)
        if writer is not None:
            writer.close()
            row = [[TaskContext.get().partitionId()], [path], [len(writer.counts)], [sum(writer.counts)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(row, (pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                names=["part", "path", "n_docs", "n_ids"],
            )

    return write


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write every text's token ids, each followed by `end_id`, in ascending id order.

    `folder` must be shared by the cluster. Returns one row per file: ``part`` (its place
    in the order), ``path``, ``n_docs``, ``n_ids`` and ``start``, the number of ids in the
    files before it. Null texts count as empty; null ids come first. Other columns are
    not written. Only files named in the result count: a repeated task leaves its first
    file unused.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_or_empty(text_column).alias("text"))
    written = checkpointed(
        rows.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(_write_part(folder, content, end_id), "part int, path string, n_docs long, n_ids long")
    )
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _read_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            file = TokenFile(path)
            starts = start + np.concatenate([[0], np.cumsum(file.counts)])
            for low in range(0, len(file.counts), 1024):
                at = range(low, min(low + 1024, len(file.counts)))
                columns = [
                    pa.array(file.doc_ids[low : at.stop], mask=file.doc_ids[low : at.stop] == NO_ID),
                    pa.array(starts[low : at.stop]),
                    pa.array(file.counts[low : at.stop]),
                    pa.array([zlib.crc32(file.frame(i)) for i in at], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document in `files` (as :func:`write_token_files` returns them).

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own, and
    ``ids_crc32`` is the checksum of its ids' bytes. Every frame is read and verified.
    """
    # A number of its own, or the few small rows would be read by one task.
    spread = files.select("path", "start").repartition(shuffle_partitions(files.sparkSession), "path")
    return spread.mapInArrow(_read_part, "doc_id long, start long, n_tokens long, ids_crc32 long")
