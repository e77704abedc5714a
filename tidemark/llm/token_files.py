"""Token files: frequency-ranked ids in byte-aligned variable length, with separate control bytes.

The most frequent token gets rank 0, so most tokens take one byte.  Four ranks
share a control byte that holds their lengths, two bits each, and their bytes
follow in a stream of their own, lowest byte first.  numpy looks the lengths up
in a table of all control bytes and decodes a whole batch at once.

A token file is a Parquet folder with one row per document, in ascending order
of doc_id, written by Spark's committed writer: ``part`` and ``start_in_part``
give the place of a document's first token, ``control`` and ``data`` its ranks.
The ranks' token ids lie beside it in ``vocabulary``; their number is bounded by
the tokenizer.

Null texts are empty and hold only the end id, null doc_ids come first, and
repeated rows are written one by one.  An empty table gives an empty file.
Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.rows import written
from tidemark.session import run_folder
from tidemark.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Words, and pieces of words, whose ids a Python worker remembers at most.
REMEMBERED = 600_000
# Documents that a Python worker encodes or decodes together.
ROWS_AT_ONCE = 500

# For every control byte, the lengths of its four numbers.
LENGTHS = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)], dtype=np.uint8)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``ROWS_AT_ONCE`` in a batch, so that a worker's arrays stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def encode_numbers(numbers: np.ndarray, lengths: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control and data bytes of joined lists of unsigned 32-bit numbers, each list for itself.

    The last four of a list are filled up with zeros.
    """
    filled = -(-lengths // 4) * 4
    padded = np.zeros(int(filled.sum()), dtype="<u4")
    shift = np.cumsum(filled) - filled - (np.cumsum(lengths) - lengths)
    padded[np.arange(len(numbers)) + np.repeat(shift, lengths)] = numbers
    codes = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    groups = codes.reshape(-1, 4)
    control = (groups[:, 0] | groups[:, 1] << 2 | groups[:, 2] << 4 | groups[:, 3] << 6).tobytes()
    data = padded.view(np.uint8).reshape(-1, 4)[np.arange(4) <= codes[:, None]].tobytes()
    ends = np.cumsum(filled)
    data_ends = np.concatenate([[0], np.cumsum(codes + np.int64(1))])[ends]
    return cut(control, ends // 4), cut(data, data_ends)


def cut(joined: bytes, ends: np.ndarray) -> list[bytes]:
    return [joined[begin:end] for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist())]


def decode_numbers(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """All numbers of joined control and data bytes, the filling zeros included."""
    lengths = LENGTHS[control].ravel()
    ends = np.cumsum(lengths, dtype=np.int64)
    starts = ends - lengths
    numbers = data[starts].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        if len(longer):
            numbers[longer] |= data[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return numbers


class RememberedIds(dict):
    """The ids of strings as bytes, encoded when first asked for.

    Most strings are rare, and fill the memory; it is emptied when full, and
    frequent ones soon return.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, some: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[some] = self.encode(some)
        return found


class WordEncoder:
    """Encodes texts word by word and remembers the ids of what recurs.

    Exact for tokenizers that lower-case and split texts as ``TOKENIZER_FILE``
    does.  No token crosses white space.  Words of plain Latin letters are cut
    into its pieces: letters, single digits, everything else, which go straight
    to its model.  Words of other texts take all of its steps.
    """

    PLAIN = re.compile("[\x00-\x1B\x20-\x7F\xA1\xAB\xBB\xBF\xC0-\xD6\xD8-\xF6\xF8-\xFF]*")
    PIECES = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-z\xDF-\xF6\xF8-\xFF]+|[0-9]|[^a-z0-9\xDF-\xF6\xF8-\xFF]+")
    WORDS = re.compile("[^\x20\x09-\x0D]+")

    def __init__(self, path: str, kind: np.dtype):
        # A Spark task has one core: more threads would compete with other tasks and hold memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        model, code = tokenizer.model, "H" if kind.itemsize == 2 else "I"
        # The model's vocabulary writes every byte as a visible character: its own, or the next free one from U+0100 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [byte for byte in range(256) if byte not in visible]
        as_visible = {byte: 0x100 + place for place, byte in enumerate(hidden)}

        def encode_piece(piece: str) -> bytes:
            if not piece.isascii() or not piece.isprintable():
                piece = piece.encode().decode("latin-1").translate(as_visible)
            return array(code, [token.id for token in model.tokenize(piece)]).tobytes()

        pieces = RememberedIds(encode_piece)
        self.plain_words = RememberedIds(
            lambda word: pieces[word] if word.isalpha() else b"".join([pieces[piece] for piece in self.PIECES.findall(word)]))
        self.words = RememberedIds(lambda word: array(code, tokenizer.encode(word, add_special_tokens=False).ids).tobytes())

    def encode(self, text: str) -> bytes:
        """The ids of a text, as numbers of the encoder's kind."""
        # Special tokens, which begin with "<|", count only in their own case.
        if self.PLAIN.fullmatch(text) and "<|" not in text:
            return b"".join(map(self.plain_words.__getitem__, text.lower().split()))
        return b"".join(map(self.words.__getitem__, self.WORDS.findall(text)))


# One encoder per Python worker, kept between its tasks.
ENCODERS: dict[str, WordEncoder] = {}


def id_kind(tokenizer: str) -> np.dtype:
    """The smallest type of numbers that holds all ids of a tokenizer."""
    return np.dtype("<u2" if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else "<u4")


def token_table(docs: DataFrame, tokenizer: str, kind: np.dtype, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids`` of every row, the end id last, as bytes of ``kind``."""
    end = np.array([end_id], dtype=kind).tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in ENCODERS:
            ENCODERS[tokenizer] = WordEncoder(tokenizer, kind)
        encode = ENCODERS[tokenizer].encode
        for batch in small_batches(batches):
            ids = pa.array([encode(text.as_py() or "") + end for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids binary")


def write_token_file(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode all texts and write them to ``path`` in ascending doc_id order."""
    spark, kind = docs.sparkSession, id_kind(tokenizer)
    tokens = written(token_table(docs, tokenizer, kind), "tokens")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in small_batches(batches):
            more = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=kind), minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], names=["id", "n"])

    counts = tokens.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per vocabulary entry in use: bounded by the tokenizer, not by the texts.
    by_rank = [row["id"] for row in counts.orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame(list(enumerate(by_rank)), "rank int, id int").coalesce(1).write.parquet(f"{path}/vocabulary")
    ranks = np.zeros(max(by_rank, default=0) + 1, dtype=np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in small_batches(batches):
            numbers = ranks[np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype=kind)]
            lengths = pc.binary_length(batch.column(2)).to_numpy() // kind.itemsize
            ends = start + np.cumsum(lengths, dtype=np.int64)
            control, data = encode_numbers(numbers, lengths.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(ends - lengths, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(control, pa.binary()), pa.array(data, pa.binary())],
                names=["part", "doc_id", "start_in_part", "n_tokens", "control", "data"])
            start = int(ends[-1])

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    schema = "part int, doc_id long, start_in_part long, n_tokens long, control binary, data binary"
    (ordered.select(F.spark_partition_id().alias("part"), "*").mapInArrow(packed, schema)
     .write.parquet(f"{path}/documents"))


def read_token_file(spark: SparkSession, path: str, column: str = "ids array<int>", of_ids: Callable[[np.ndarray], object] = lambda ids: ids) -> DataFrame:
    """``doc_id, start, n_tokens`` and the ids of every document; ``start`` counts the tokens of all documents before it.

    ``column`` and ``of_ids`` may ask for something else made of the ids, which then never leave the Python worker.
    """
    rows = spark.read.parquet(f"{path}/documents")
    by_rank = [row["id"] for row in spark.read.parquet(f"{path}/vocabulary").orderBy("rank").collect()]
    vocabulary = np.array(by_rank or [0], dtype=np.int32)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            control, data = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint8) for i in (4, 5))
            ids, lengths = vocabulary[decode_numbers(control, data)], batch.column(3).to_numpy()
            filled = -(-lengths // 4) * 4
            begins = np.cumsum(filled) - filled
            found = pa.array([of_ids(ids[begin:begin + length]) for begin, length in zip(begins, lengths)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], found], names=["part", "doc_id", "start_in_part", "n_tokens", column.split()[0]])

    schema = f"part int, doc_id long, start_in_part long, n_tokens long, {column}"
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (rows.mapInArrow(unpacked, schema).join(F.broadcast(parts.select("part", before.alias("before"))), "part")      # one row per written part
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", column.split()[0]))


def token_file_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ``documents`` table as a token file, read it back, and return place, length and checksum per document."""
    path = run_folder(spark, "token-file")
    write_token_file(read_table(spark, folder, "documents"), path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_file(spark, path, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
