"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Text is split into chunks at boundaries that no token can span. Chunks repeat heavily in natural language, so each
task encodes only the distinct chunks and uses Arrow to expand their token ids back into the original order.
"""

import json
import os
from array import array
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    map_blocks,
    lengths_to_offsets,
    text_or_empty,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_BYTES = 4

# Byte-level pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
_WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Each worker caches the token ids of up to this many short chunks, which uses about 30 MB.
_CHUNK_CACHE_SIZE = 170_000
_SHORT_CHUNK_LENGTH = 48

_TOMBSTONE = -1


class BytePairCodec:
    """Encode and decode columns using the byte-level BPE vocabulary in a `tokenizer.json` file.

    `path` defaults to `byte_bpe_50k.json` in the directory set by the TOKENIZER_DIR environment variable. Only the
    driver reads the file. Both methods operate row by row, so row ids, duplicates and other columns have no effect.

    Jobs that only need the token ids can set `compiled` to encode short chunks with tiktoken. The ids are identical.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, compiled: bool = False
    ):
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        rules, token_bytes = read_vocabulary(vocab_path)
        # tiktoken uses token ids as merge ranks, so it only supports vocabularies whose ids follow merge order.
        if compiled and rules.merged_ids == sorted(set(rules.merged_ids)):
            ranks = {
                token_bytes[token_id].as_py(): token_id
                for token_id in (*rules.byte_ids, *rules.merged_ids)
            }
            rules.compiled = tiktoken.Encoding(
                "", pat_str=_WORD.pattern, mergeable_ranks=ranks, special_tokens={}
            )
        self._rules = spark.sparkContext.broadcast(rules)
        self._spellings = spark.sparkContext.broadcast(token_bytes)

    def encode(self, text: Column | str) -> Column:
        """Encode text as `array<int>` token ids without truncation. Null or empty text yields an empty array.

        Special tokens are not added, but any that appear in the text are encoded as their own ids.
        """
        rules = self._rules
        valid_text = F.make_valid_utf8(text_or_empty(text))
        return map_blocks(
            lambda texts: encode_texts(texts, rules.value), valid_text, "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, including special tokens.

        A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        token_bytes = self._spellings
        ids_or_empty = F.coalesce(ids, F.array().cast("array<int>"))
        return map_blocks(
            lambda id_lists: decode_ids(id_lists, token_bytes.value),
            ids_or_empty,
            "string",
        )


def pack_token_ids(ids: Column | str) -> Column:
    """Serialize a non-null array of token ids as little-endian uint32 values, the format used by token files."""

    def pack(batch: pa.Array) -> pa.Array:
        data = batch.flatten().to_numpy().astype("<i4", copy=False).view(np.uint8)
        return from_byte_buffer(
            data, lengths_to_offsets(batch.value_lengths().to_numpy()) * ID_BYTES
        ).cast(pa.binary())

    return F.arrow_udf(pack, "binary")(ids)


def read_vocabulary(path: Path) -> tuple[SimpleNamespace, pa.Array]:
    """Load the encoding rules and the id-to-bytes lookup table. Both can be unpickled without this package."""
    config = json.loads(path.read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens", [])
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in added
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(
            _find_chunk_starts(np.frombuffer(token["content"].encode(), np.uint8)).any()
            for token in added
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")

    vocab = model["vocab"]
    alphabet = _bytes_to_unicode()
    merge_pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    special_ids = {token["content"]: token["id"] for token in added}
    special_regex = (
        "|".join(map(regex.escape, sorted(special_ids, key=len, reverse=True)))
        or "(?!)"
    )
    ranks = [{} for _ in range(max(vocab.values()) + 2)]
    for rank, (left, right) in enumerate(merge_pairs):
        ranks[vocab[left]][vocab[right]] = rank
    rules = SimpleNamespace(
        byte_ids=[vocab[char] for char in alphabet],
        ranks=ranks,
        merged_ids=[vocab[left + right] for left, right in merge_pairs],
        special_ids=special_ids,
        special_pattern=regex.compile(f"({special_regex})"),
        compiled=None,
        cache={},
    )
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    id_to_bytes = {
        i: bytes(map(char_to_byte.get, token))
        for token, i in vocab.items()
        if token not in special_ids
    }
    id_to_bytes |= {i: token.encode() for token, i in special_ids.items()}
    return rules, pa.array(
        [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
        pa.large_binary(),
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 maps to itself, other bytes to U+0100 onwards."""
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    fallback_codepoints = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible_bytes else next(fallback_codepoints))
        for byte in range(256)
    ]


def merge_symbols(
    symbols: Sequence[int],
    ranks: Sequence[Mapping[int, int]],
    merged_ids: Sequence[int],
) -> list[int]:
    """Merge adjacent symbols until no BPE merge applies, lowest rank first and leftmost on ties, in O(n log n).

    `ranks[left][right]` is a pair's merge rank and `merged_ids[rank]` is the resulting token id. The last entry of
    `ranks` must be empty. The symbols form a doubly linked list, and a min-heap holds the candidate merge positions.
    A heap entry is skipped as stale if the pair at its position has changed.
    """
    size = len(symbols)
    symbols = [*symbols, _TOMBSTONE]
    prev_links = list(range(-1, size))
    next_links = list(range(1, size + 1))
    heap = [
        (rank, i)
        for i in range(size - 1)
        if (rank := ranks[symbols[i]].get(symbols[i + 1])) is not None
    ]
    heapify(heap)
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        prev_pos = prev_links[left]
        merged_id = merged_ids[rank]
        next_pos = next_links[right]
        symbols[left], symbols[right] = merged_id, _TOMBSTONE
        next_links[left], prev_links[next_pos] = next_pos, left
        if (rank := ranks[symbols[prev_pos]].get(merged_id)) is not None:
            heappush(heap, (rank, prev_pos))
        if (rank := ranks[merged_id].get(symbols[next_pos])) is not None:
            heappush(heap, (rank, left))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def encode_texts(texts: pa.Array, rules: SimpleNamespace) -> pa.Array:
    """Encode each text in a block as a list of token ids."""
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = _find_chunk_starts(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = from_byte_buffer(data, boundaries).dictionary_encode()
    get_cached = rules.cache.get
    unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
    encoded = pa.array(
        [get_cached(chunk) or _encode_chunk(chunk, rules) for chunk in unique_chunks],
        pa.large_binary(),
    )
    ids, chunk_offsets = to_byte_buffer(encoded.take(chunks.indices))
    id_offsets = chunk_offsets[np.searchsorted(boundaries, text_offsets)] // ID_BYTES
    return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids.view(np.int32))


def _find_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of chunk boundaries, which no pre-tokenized word can span.

    A chunk starts where whitespace follows non-whitespace, or a period or comma follows a lowercase ASCII letter.
    """
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    # Non-ASCII whitespace is two bytes with lead byte C2, or three with E1 to E3. Skipping a boundary is always safe.
    may_end_whitespace = is_whitespace.copy()
    may_end_whitespace[1:] |= data[:-1] == 0xC2
    may_end_whitespace[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & ~may_end_whitespace[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    return is_boundary


def _encode_chunk(chunk: bytes, rules: SimpleNamespace) -> bytes:
    text = chunk.decode()
    is_short = len(chunk) <= _SHORT_CHUNK_LENGTH
    if (
        rules.compiled
        and is_short
        and not any(map(text.__contains__, rules.special_ids))
    ):
        ids = rules.compiled.encode_ordinary(text)
    else:
        ids = _encode_words(text, rules)
    encoded = array("i", ids).tobytes()
    if is_short:
        if len(rules.cache) >= _CHUNK_CACHE_SIZE:
            rules.cache.clear()
        rules.cache[chunk] = encoded
    return encoded


def _encode_words(text: str, rules: SimpleNamespace) -> list[int]:
    ids, byte_ids = [], rules.byte_ids
    for segment in rules.special_pattern.split(text):
        if segment in rules.special_ids:
            ids.append(rules.special_ids[segment])
        else:
            for word in _WORD.findall(segment):
                ids += merge_symbols(
                    [byte_ids[byte] for byte in word.encode()],
                    rules.ranks,
                    rules.merged_ids,
                )
    return ids


def decode_ids(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """Decode each list of token ids in a block to a string."""
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes))), ids, None
    )
    data, id_offsets = to_byte_buffer(token_bytes.take(valid_ids).fill_null(b""))
    decoded_bytes = from_byte_buffer(
        data, id_offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
    )
    try:
        return decoded_bytes.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in decoded_bytes.to_pylist()],
            pa.string(),
        )
