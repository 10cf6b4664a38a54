"""Pack tokenised documents into training sequences by concatenating and cutting.

Each partition tokenises its documents and counts tokens up to each one.  Running sums of
the partition totals then place every document in one endless stream of tokens, which is
cut every ``LENGTH`` tokens.  A document that crosses a cut leaves one piece on either
side; only the last sequence needs padding.

Tokens are those of a byte-level BPE vocabulary, with an end token after each document.
Most texts are encoded from its rank file, which is fast.  Texts that hold one of the
vocabulary's added tokens, or a run of white space too long for that, are encoded from its
full definition, which gives the same ids otherwise.

Defined results: a NULL or empty text is its end token alone; an added token within a text,
such as ``<|endoftext|>``, is its one id; repeated rows are packed each; extra columns are ignored;
an empty table gives no pieces.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from apiary.llm.storage import stored
from apiary.sources.tables import read_table

LENGTH = 2048
END = 1
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")
#: How byte-level BPE vocabularies of this kind split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_encoding(path: str) -> Encoding:
    """The vocabulary of a rank file: lines of a token's bytes in base64 and its id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    if len(ranks) > 1 << 16:
        raise ValueError("ids of this vocabulary do not fit into 16 bits")
    return Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@cache
def text_encoder(path: str) -> Callable[[str], list[int]]:
    """The ids of a text, by a rank file and the JSON definition of the same name beside it."""
    ordinary = load_encoding(path).encode_ordinary
    full = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
    added = [token.content for token in full.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        if any(token in text for token in added) or len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return full.encode(text, add_special_tokens=False).ids
        return ordinary(text)

    return encode


def _tokenised(path: str, end: int):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(path)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                ids = [array("H", [*encode(t or ""), end]).tobytes() for t in some.column(1).to_pylist()]
                ends = before + np.cumsum([len(x) // 2 for x in ids])
                starts = np.concatenate([[before], ends[:-1]])
                before = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "start", "ids"])

    return tokenise


def _pieces(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, offset, ids in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = np.frombuffer(ids, "<u2").astype("<u4")
                start = 0
                while start < len(tokens):
                    sequence, at = divmod(offset + start, length)
                    piece = tokens[start : start + length - at]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(tokens), sequence, at, piece.tobytes()))
                    start += len(piece)
            kinds = [batch.schema.field(0).type, *[pa.int64()] * 6, pa.binary()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*PIECE, "ids"])

    return cut


PIECE = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """Cut documents (doc_id, text) into the pieces of fixed-length sequences.

    ``tokenizer`` is the path of a byte-level BPE rank file that every executor can read, with
    the vocabulary's JSON definition beside it.
    Returns one row per piece: doc_id, start (in the document), length, ids_crc32,
    doc_tokens, sequence_id, offset (in the sequence) and ids (little-endian 32-bit).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    tokens = docs.select("doc_id", "text").mapInArrow(_tokenised(tokenizer, end), f"doc_id {kind}, part int, start long, ids binary")
    tokens = stored(tokens, "packing-tokens")
    totals = tokens.groupBy("part").agg(F.max(F.col("start") + F.octet_length("ids") / 2).cast("long").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    starts = stored(totals.select("part", before.alias("before")), "packing-starts")  # a row per partition
    placed = tokens.join(starts, "part").select("doc_id", (F.col("before") + F.col("start")).alias("offset"), "ids")
    numbers = ", ".join(f"{c} long" for c in PIECE[1:])
    return placed.mapInArrow(_pieces(length), f"doc_id {kind}, {numbers}, ids binary")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 2048, with a checksum per piece."""
    docs = read_table(spark, tables_dir, "documents")
    return packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).drop("ids")
