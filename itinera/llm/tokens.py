"""Byte-level BPE over whole texts, long ones cut into leaves that are encoded in parallel.

A text longer than ``LEAF_CHARS`` is halved until its pieces are short enough.
Spark spreads the pieces over the cluster, and each is encoded by itself. Going
back up the tree, the two sides of every cut are joined: a window of tokens on
both sides is encoded again, and grows until its outer tokens are those that the
sides already have. From there on both encodings are the same, because whether
two neighbouring tokens can stand side by side depends on these two alone.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
LEAF_CHARS = 32_768
#: First window at a cut, in tokens on each side (longer than any special token's text),
#: and how many tokens at each end of a window have to agree.
WINDOW = 32
AGREE = 4


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=SPECIAL_TOKENS)


def read_ranks(path: str) -> bytes:
    """A ``.tiktoken`` vocabulary: one base64 token and its rank per line (1 to 2 MB)."""
    with open(path, "rb") as f:
        return f.read()


def encode_text(codec: tiktoken.Encoding, text: str) -> list[int]:
    return codec.encode(text, allowed_special="all")


def _inside_character(codec: tiktoken.Encoding, token: int) -> bool:
    return codec.decode_single_token_bytes(token)[0] & 0xC0 == 0x80


def join_encodings(codec: tiktoken.Encoding, left: list[int], right: list[int]) -> list[int]:
    """The encoding of the text of ``left`` followed by the text of ``right``."""
    if not left or not right:
        return left + right
    size = WINDOW
    while True:
        i, j = max(0, len(left) - size), min(len(right), size)
        while i > 0 and _inside_character(codec, left[i]):
            i -= 1
        while j < len(right) and _inside_character(codec, right[j]):
            j += 1
        window = encode_text(codec, codec.decode_bytes(left[i:] + right[:j]).decode("utf-8"))
        starts = i == 0 or window[:AGREE] == left[i : i + AGREE]
        ends = j == len(right) or window[-AGREE:] == right[j - AGREE : j]
        if starts and ends:
            return left[:i] + window + right[j:]
        size *= 2


def join_tree(codec: tiktoken.Encoding, leaves: list[list[int]]) -> list[int]:
    """Join neighbours pairwise until one encoding is left."""
    while len(leaves) > 1:
        pairs = [join_encodings(codec, *leaves[k : k + 2]) for k in range(0, len(leaves) - 1, 2)]
        leaves = pairs + leaves[len(pairs) * 2 :]
    return leaves[0]


def halves(text: str, leaf_chars: int) -> list[str]:
    """Halve a text until each piece has at most ``leaf_chars`` characters."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], leaf_chars) + halves(text[middle:], leaf_chars)


def _lists(rows: Iterable[np.ndarray | list[int]]) -> pa.ListArray:
    """An Arrow column of id lists; each row is packed as soon as it is made."""
    packed = [np.asarray(r, np.int32) for r in rows]
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in packed])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *packed]))


def _encode_column(ranks: Broadcast, text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks.value)
        for texts in batches:
            yield _lists(encode_text(codec, t.as_py() or "") for t in texts)

    return encode(text)


def encode(docs: DataFrame, ranks: bytes, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Add the column ``ids``: the token ids of each row's whole ``text``.

    A null or empty text gets an empty list. Rows are kept as they are, repeated
    ones too; a column of the name ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.drop("ids")
    long_text = F.coalesce(F.length("text"), F.lit(0)) > leaf_chars
    short = docs.where(~long_text).withColumn("ids", _encode_column(shared, F.col("text")))

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([halves(t, leaf_chars) for t in texts.to_pylist()], pa.list_(pa.string()))

    @F.arrow_udf("array<int>")
    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for rows in batches:
            yield _lists(join_tree(codec, leaves.as_py()) for leaves in rows)

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.where(long_text).select(F.monotonically_increasing_id().alias("row_id"), row)
    leaves = (
        rows.select("row_id", "row", F.posexplode(cut("row.text")).alias("leaf", "text"))
        .withColumn("row", F.when(F.col("leaf") == 0, F.col("row")))
        .repartition("row_id", "leaf")
        .select("row_id", "row", "leaf", _encode_column(shared, F.col("text")).alias("ids"))
    )
    # One document's tokens meet in one row again, as its text does.
    joined = leaves.groupBy("row_id").agg(
        F.first("row", ignorenulls=True).alias("row"),
        F.array_sort(F.collect_list(F.struct("leaf", "ids"))).alias("leaves"),
    )
    long = joined.select("row.*", join(F.transform("leaves", lambda x: x["ids"])).alias("ids"))
    return short.unionByName(long)


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """Add the column ``decoded``: the text that each row's ``ids`` stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for rows in batches:
            at, ids = rows.offsets.to_numpy(), rows.values.to_numpy(zero_copy_only=False)
            texts = (codec.decode_bytes(ids[a:b].tolist()) for a, b in zip(at[:-1], at[1:], strict=True))
            yield pa.array([t.decode("utf-8", errors="replace") for t in texts], pa.string())

    return tokens.withColumn("decoded", text_of("ids"))


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, one row per document."""
    tokens = decode(encode(docs.select("doc_id", "text"), ranks), ranks)
    ids_text = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
