"""Encode documents through a table of their distinct words, and decode the ids again.

Documents are grouped into blocks, by id or by where they are stored. Each block lists its
distinct words, dealt by hash; all listings of a word meet in one task, which
encodes it once; the ids go back to the blocks, where every position of a document looks
its word up. Only distinct words per block are shuffled, never one row per
position, so frequent words cost no more than rare ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscope.llm.word_units import WordUnits, word_units

#: A block holds the documents whose ids agree in all but so many low bits.
BLOCK_BITS = 12
#: Encoded words that a task remembers; beyond them the memory starts anew.
REMEMBERED_WORDS = 300_000


def _blocks(docs: DataFrame, keep: Sequence[str], block: Column | None) -> DataFrame:
    """The block, the text, doc_id and the columns to keep; rows without a block or an id are spread by their text."""
    number = F.col("doc_id").cast("long")
    block = F.coalesce(F.shiftright(number, BLOCK_BITS) if block is None else block.cast("long"), F.xxhash64("text"))
    text = F.coalesce("text", F.lit(""))
    return docs.select(block.alias("block"), text.alias("text"), number.alias("doc_id"), *keep)


def _by_block(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Each block of a batch, with its rows."""
    blocks = batch.column(0).to_numpy()
    for block in np.unique(blocks):
        yield int(block), batch.filter(pa.array(blocks == block))


_NO_WORDS = [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.binary())]


def _packed(**columns: pa.Array) -> bytes:
    """Columns as one compressed value, far smaller in a shuffle than a row for each."""
    rows = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return zstandard.ZstdCompressor(level=9).compress(sink.getvalue())


def _unpacked(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(packed)).read_all()


def _dealt_words(units: WordUnits, texts: Iterable[str], tasks: int) -> dict[int, list[str]]:
    """The distinct words of some texts by the task that encodes them, in order.

    The ids come back in the same order, so the words need not travel again.
    """
    lists: dict[int, list[str]] = {}
    distinct: set[str] = set()
    for text in texts:
        distinct.update(units.split(text))
    for word in sorted(distinct):
        lists.setdefault(crc32(word.encode()) % tasks, []).append(word)
    return lists


def _id_lists(ids: Sequence[bytes]) -> pa.Array:
    """Token ids, given as their bytes, as one array of lists."""
    ends = np.cumsum([0, *(len(one) // 4 for one in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    summarize: Callable[[bytes, str], tuple] | None = None,
    fields: str = "",
    keep: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """The token ids of every document, and the text they decode to.

    Returns doc_id, the columns named in ``keep``, ids (array of int) and decoded (string), one row per row of
    ``docs``; a null or empty text gives no ids and an empty string. With the ``fields``
    "ids array<int>" nothing is decoded. ``block`` numbers the blocks, some thousand documents each; without
    it they go by doc_id. Documents that are stored together should share a block. With
    ``summarize``, each document's ids (as little-endian unsigned 32-bit
    integers) and decoded text are turned into the columns ``fields`` on the
    spot instead. ``tokenizer_file`` is the JSON file of a byte-level BPE
    tokenizer, read by the calling process only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    source = _blocks(docs, keep, block)
    fields = fields or "ids array<int>, decoded string"

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = word_units(shared.value)
        for batch in batches:
            for block, rows in _by_block(batch):
                lists = _dealt_words(units, rows.column(1).to_pylist(), tasks)
                found = [(task, block, _packed(word=pa.array(words))) for task, words in lists.items()]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))) or _NO_WORDS, ["task", "block", "words"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, ids_of = word_units(shared.value), {}
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (block, task), parts in groupby(rows, key=lambda row: (row[1], row[0])):
            words = sorted({word for part in parts for word in _unpacked(part[2])["word"].to_pylist()})
            if len(ids_of) > REMEMBERED_WORDS:
                ids_of.clear()
            new = [word for word in words if word not in ids_of]
            ids_of.update((word, np.array(ids, "<u4").tobytes()) for word, ids in zip(new, units.encode(new)))
            packed = _packed(ids=pa.array(map(ids_of.get, words), pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([task]), pa.array([packed])], ["block", "task", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in _by_block(batch):
                packed = _packed(**dict(zip(rows.schema.names[1:], rows.columns[1:])))
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([packed])], ["block", "rows"])

    def decode(docs_of_block: pa.Table, ids_of_block: pa.Table) -> pa.Table:
        pieces = byte_pieces(shared.value)
        units = word_units(shared.value)
        tables = [_unpacked(packed.as_py()) for packed in docs_of_block["rows"]]
        lists = _dealt_words(units, (text for rows in tables for text in rows["text"].to_pylist()), tasks)
        ids_of: dict[str, bytes] = {}
        for task, packed in zip(ids_of_block["task"].to_pylist(), ids_of_block["ids"]):
            ids_of.update(zip(lists[task], _unpacked(packed.as_py())["ids"].to_pylist(), strict=True))

        def text_of(ids: bytes) -> str:
            return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")

        done = []
        for rows in tables:
            ids = [b"".join(map(ids_of.__getitem__, units.split(text))) for text in rows["text"].to_pylist()]
            if summarize:
                results = zip(*(summarize(one, text_of(one)) for one in ids))
                made = [pa.array(column, kind) for column, kind in zip(results, arrow.types[len(keep) + 1 :])]
            else:
                made = [_id_lists(ids), *([pa.array(map(text_of, ids), pa.string())] if len(arrow) > len(keep) + 2 else [])]
            done.append(pa.Table.from_arrays([*rows.select(["doc_id", *keep]).columns, *made], schema=arrow))
        return pa.concat_tables(done)

    schema = StructType([*source.schema.fields[2:], *StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)
    listed = source.mapInArrow(list_words, "task long, block long, words binary").repartitionById(tasks, F.col("task").cast("int"))
    encoded = listed.sortWithinPartitions("block").mapInArrow(encode_words, "block long, task long, ids binary")
    packed = source.mapInArrow(pack, "block long, rows binary")
    return packed.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(decode, schema)


@lru_cache(maxsize=2)
def byte_pieces(tokenizer_json: str) -> list[bytes]:
    """The bytes of every token id.

    Byte-level vocabularies write a byte as one printable character: the
    printable bytes stand for themselves, the others for the characters from
    U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in plain]
    byte_of = {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(rest)}
    tokenizer = word_units(tokenizer_json).tokenizer
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [bytes(map(byte_of.__getitem__, token)) for token in tokens]


def _digests(ids: bytes, decoded: str) -> tuple:
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of the ids and of the decoded text of every document."""
    return encode_texts(docs, tokenizer_file, _digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
