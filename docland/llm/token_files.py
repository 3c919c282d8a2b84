"""Token files: the ids of every document, in byte-aligned variable-length codes.

A folder of token files holds two Parquet tables.  ``ranks`` lists the ids from
the most to the least frequent; a document stores the ranks of its ids, so that
frequent ones take a single byte.  ``documents`` has one row per document in
ascending order of id, with two byte strings: ``control`` packs four 2-bit
lengths into each byte, and ``data`` has the 1 to 4 bytes of every rank, lowest
first.  Keeping the lengths apart lets a reader find all codes of a document at
once, by table lookup, instead of one after the other.

Spark commits the files, so a lost or repeated task leaves none behind.
"""

from __future__ import annotations

import bisect
import codecs
import functools
import itertools
import operator
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docland.llm.stored import stored
from docland.llm.text_chunks import ChunkEncoder, in_slices
from docland.runtime import new_run_dir, read_table

#: For each control byte, its four code lengths less one, each as a byte.
_EXTRA = np.array([sum((byte >> shift & 3) << 4 * shift for shift in (0, 2, 4, 6)) for byte in range(256)], "<u4")
#: For each code length less one, which of a value's four bytes are kept.
_KEPT = np.array([0x1, 0x101, 0x10101, 0x1010101], "<u4")


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    octets = np.ascontiguousarray(values, "<u4").view(np.uint8)
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = extra
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control.tobytes(), octets.compress(_KEPT.take(extra).view(bool)).tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values that ``pack`` stored."""
    extra = _EXTRA.take(np.frombuffer(control, np.uint8)).view(np.uint8)[:count]
    octets = np.zeros(4 * count, np.uint8)
    octets[_KEPT.take(extra).view(bool)] = np.frombuffer(data, np.uint8)
    return octets.view("<u4")


_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ſ", r".,;:!?#$%&*+/=@^_`~(){}\"\\\-"  # no signs that special tokens are made of
#: A space and Latin words with nothing between them but marks and single line ends.
_SPACED_WORDS = re.compile(rf" [{_LETTERS}]+(?:(?:[{_MARKS}]+\n?|\n)[{_LETTERS}]+)*[{_MARKS}]*")
#: Bytes of these letters in UTF-8, as characters of the same numbers.
_BYTES = "A-Za-z\x80-\xbf\xc3-\xc5"
#: A token of spaced words that reaches across a place where the split pattern cuts them.
_ACROSS = re.compile(rf"(?s)(?!.*[^{_BYTES}{_MARKS} \n]).*(?:[{_BYTES}{_MARKS}][ \n]|[{_BYTES}][{_MARKS}]|[{_MARKS}\n][{_BYTES}])")
#: Spaced words that the model takes at once; its time for each grows with longer texts.
_WORDS_AT_ONCE = 30


def _byte_signs() -> str:
    """The sign by which the model knows each byte: its own character if it can be seen, else one from U+0100 on."""
    hidden = [byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD]
    return "".join(chr(0x100 + hidden.index(byte)) if byte in hidden else chr(byte) for byte in range(256))


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model, signs, to_signs, vocabulary = tokenizer.model, _byte_signs(), codecs.charmap_decode, tokenizer.get_vocab()
    to_bytes = str.maketrans(signs, "".join(map(chr, range(256))))
    # The model only joins neighbours into tokens that it has.  If none reaches across a cut, it can take
    # many words in a row, without the steps that come before it, and each begins with the token of its space.
    in_a_row = not model.ignore_merges and not any(_ACROSS.match(token.translate(to_bytes)) for token in vocabulary)
    spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    spaced[[number for token, number in vocabulary.items() if token[0] == signs[0x20]]] = True

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.fromiter(map(bool, map(_SPACED_WORDS.fullmatch, texts)), bool, len(texts)) & in_a_row
        words = list(itertools.compress(texts, plain))
        rows = ("".join(words[k:k + _WORDS_AT_ONCE]).encode() for k in range(0, len(words), _WORDS_AT_ONCE))
        tokens = itertools.chain.from_iterable(model.tokenize(to_signs(row, "strict", signs)[0]) for row in rows)
        ids = np.fromiter(map(operator.attrgetter("id"), tokens), np.uint32)
        other = [tokenizer.encode(text, add_special_tokens=False).ids for text in itertools.compress(texts, ~plain)]
        lengths = np.empty(len(texts), np.int64)
        lengths[plain] = np.diff(np.flatnonzero(spaced[ids]), append=len(ids))
        lengths[~plain] = np.fromiter(map(len, other), np.int64, len(other))
        if other:
            order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
            ids = np.concatenate([ids, np.fromiter(itertools.chain.from_iterable(other), np.uint32)])
            ids = ids[np.argsort(np.repeat(order, lengths[order]), kind="stable")]
        return ids, lengths

    return ChunkEncoder(encode)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id, ids, counts``: a row for every text, and one for each task with how often it met each id."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = _encoder(tokenizer_path), np.zeros(0, np.int64)
        names, id_type = ["doc_id", "ids", "counts"], None
        for batch in in_slices(batches):
            ids, id_type = encoder.ids(batch.column(1), end_id), batch.column(0).type
            here = np.bincount(np.frombuffer(ids.buffers()[2], "<u4"), minlength=len(total))
            here[:len(total)] += total
            total = here
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.nulls(len(ids), pa.binary())], names)
        if id_type is not None:
            yield pa.RecordBatch.from_arrays([pa.nulls(1, id_type), pa.nulls(1, pa.binary()), pa.array([total.tobytes()])], names)

    return docs.mapInArrow(encoded, f"doc_id {kind}, ids binary, counts binary")


def _frequencies(ids: DataFrame) -> DataFrame:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column(0):
                total = np.frombuffer(counts.as_py(), np.int64)
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["id", "n"])

    return (ids.where("counts is not null").select("counts").mapInArrow(counted, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write its ids, followed by ``end_id``, to token files in a new folder.

    A null text counts as empty and has the end id alone.  Rows with a null id come
    first, and rows with the same id stay next to each other.  The string of a special token in
    a text becomes that token's id, as the library does it by default.  The tokenizer's file
    must lie at the same path on every executor (by default in TOKENIZER_DIR).
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ids = stored(_ids(rows, tokenizer_path or default_tokenizer(), end_id), "token-ids")
    # One row for each id of the vocabulary, however large the corpus.
    order = [row["id"] for row in _frequencies(ids).orderBy(F.desc("n"), "id").collect()]
    (spark.createDataFrame(list(enumerate(order)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks"))
    rank = np.zeros(max(order, default=0) + 1, np.uint32)
    rank[order] = np.arange(len(order))
    ids = ids.where("counts is null")

    kind = rows.schema["doc_id"].dataType.simpleString()
    # The shards' bounds come from the ids of documents alone, so that texts are packed only once.
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = ids.select("doc_id").repartitionByRange(count, "doc_id").withColumn("range", F.spark_partition_id())
    firsts = sorted(r["first"] for r in ranges.groupBy("range").agg(F.min("doc_id").alias("first")).collect()
                    if r["first"] is not None)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [np.frombuffer(value.as_py(), "<u4") for value in batch.column(1)]
            codes = [pack(rank[one]) for one in found]
            shards = [0 if one is None else max(bisect.bisect_right(firsts, one) - 1, 0) for one in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, found), pa.int64()), pa.array((c for c, _ in codes), pa.binary()),
                 pa.array((d for _, d in codes), pa.binary()), pa.array(shards, pa.int32())],
                ["doc_id", "n_tokens", "control", "data", "shard"])

    (ids.select("doc_id", "ids").mapInArrow(packed, f"doc_id {kind}, n_tokens long, control binary, data binary, shard int")
     .repartitionById(max(len(firsts), 1), "shard").sortWithinPartitions("doc_id", "n_tokens", "data")
     .write.parquet(f"{path}/documents"))


def _read(spark: SparkSession, path: str, name: str, sql_type: str, made_of: Callable[[bytes], object]) -> DataFrame:
    """``shard, doc_id, n_tokens`` of token files, and what is made of each document's ids."""
    order = [row["id"] for row in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()]
    token = np.array(order, "<u4")
    arrow_type = {"binary": pa.binary(), "long": pa.int64()}[sql_type]

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = zip(*(batch.column(column).to_pylist() for column in ("control", "data", "n_tokens")))
            found = pa.array((made_of(token[unpack(*row)].tobytes()) for row in rows), arrow_type)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("shard", "doc_id", "n_tokens")), found],
                                             ["shard", "doc_id", "n_tokens", name])

    files = spark.read.parquet(f"{path}/documents")
    kind = files.schema["doc_id"].dataType.simpleString()
    return files.mapInArrow(unpacked, f"shard int, doc_id {kind}, n_tokens long, {name} {sql_type}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``shard, doc_id, n_tokens`` and ``ids``, as little-endian unsigned 32-bit integers, from token files."""
    return _read(spark, path, "ids", "binary", bytes)


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` from token files: where each document's ids begin in the sequence of all.

    The checksum is taken of the ids as they are read.  The running sum is taken within
    each shard and shifted by the ids of the shards before it.
    """
    sums = stored(_read(spark, path, "ids_crc32", "long", zlib.crc32), "token-index")
    earlier = F.sum("in_shard").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = (sums.groupBy("shard").agg(F.sum("n_tokens").alias("in_shard"))
              .select("shard", F.coalesce(earlier, F.lit(0)).alias("earlier")))
    inside = Window.partitionBy("shard").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (sums.withColumn("until", F.sum("n_tokens").over(inside)).join(shards, "shard")
            .select("doc_id", (F.col("earlier") + F.col("until") - F.col("n_tokens")).alias("start"), "n_tokens",
                    "ids_crc32"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write token files of all documents, and index the files as read back."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return token_file_index(spark, path)
