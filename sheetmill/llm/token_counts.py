"""Token counting for a byte-level BPE vocabulary, skipping merges for known single tokens.

Text is split into pre-tokens (roughly words), and merges never cross their boundaries. A string in
the vocabulary does not necessarily encode to one token, since higher-priority merges may split it
differently. Each vocabulary string is therefore encoded once up front. Pre-tokens verified to be a
single token are counted by lookup, and only the rest go through BPE merging.
"""

import heapq
import json
import re
import sys
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length
from tokenizers import Regex, normalizers

from sheetmill.llm.arrays import to_code_points, find_run_starts
from sheetmill.llm.corpus import configure_arrow_batch_size, sanitize_text

MAX_REMEMBERED = 1 << 19
MAX_CACHED_CHARS = 64
_FIRST_ASTRAL = 0x10000
_ASTRAL = re.compile("[\U00010000-\U0010ffff]")

# Byte-level BPE pre-tokenization regex, with placeholders for letters, numbers and whitespace.
_PRE_TOKEN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Bytes that a vocabulary file stores as is. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

MergeRanks = dict[tuple[bytes, bytes], int]


class Vocabulary(NamedTuple):
    """Lookup tables and patterns for counting BPE tokens.

    ``pre_token_patterns`` holds a fast regex for BMP-only text (up to U+FFFF) and a general one.
    """

    merge_ranks: MergeRanks
    whole_tokens: frozenset[str]
    special_tokens: tuple[str, ...]
    pre_token_patterns: tuple[str, str]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file and precompute which strings encode to a single token."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_bpe(config)
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = dict(enumerate(non_printable, 0x100))

    def to_bytes(token: str) -> bytes:
        return token.translate(byte_decoder).encode("latin-1")

    model = config["model"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    ranks = {
        (to_bytes(left), to_bytes(right)): rank
        for rank, (left, right) in enumerate(pairs)
    }
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len
    )
    strings = {
        to_bytes(token).decode(errors="replace")
        for token in model["vocab"].keys() - special_tokens
    }
    whole_tokens = frozenset(
        string for string in strings if count_merged(string.encode(), ranks) == 1
    )
    return Vocabulary(
        ranks,
        whole_tokens,
        tuple(reversed(special_tokens)),
        _build_pre_token_patterns(),
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full text.

    Null text is treated as empty. A special token that appears in the text counts as one token;
    none are added. Rows are counted independently, including duplicates. Other columns are ignored,
    and empty input gives an empty result.
    """
    configure_arrow_batch_size(docs.sparkSession)
    # The trailing dict is a per-worker cache of token counts that persists across tasks.
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast((*vocabulary, {}))

    @arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        *vocab_fields, cache = vocab_broadcast.value
        counter = TokenCounter(Vocabulary(*vocab_fields), cache)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return docs.select(
        "doc_id",
        octet_length(coalesce("text", lit(""))).cast("bigint").alias("n_bytes"),
        n_tokens(sanitize_text()).alias("n_tokens"),
    )


class TokenCounter:
    """Token counter that caches counts for all whole tokens and a bounded number of pre-tokens."""

    def __init__(self, vocabulary: Vocabulary, cache: dict[str, int]) -> None:
        self._vocabulary, self._known = vocabulary, cache
        self._fast, self._general = map(re.compile, vocabulary.pre_token_patterns)
        self._special = re.compile(
            "|".join(map(re.escape, vocabulary.special_tokens)) or "(?!)"
        )
        if not cache:
            self._forget()

    def count(self, text: str) -> int:
        pattern = self._general if _ASTRAL.search(text) else self._fast
        parts = self._special.split(text)
        get_cached, merge = self._known.get, self._merge
        counts = [
            get_cached(word) or merge(word)
            for part in parts
            for word in pattern.findall(part)
        ]
        return len(parts) - 1 + sum(counts)

    def _merge(self, pre_token: str) -> int:
        n_tokens = count_merged(pre_token.encode(), self._vocabulary.merge_ranks)
        if len(self._known) >= len(self._vocabulary.whole_tokens) + MAX_REMEMBERED:
            self._forget()
        if len(pre_token) <= MAX_CACHED_CHARS:
            self._known[pre_token] = n_tokens
        return n_tokens

    def _forget(self) -> None:
        self._known.clear()
        self._known.update(dict.fromkeys(self._vocabulary.whole_tokens, 1))


def count_merged(content: bytes, ranks: MergeRanks) -> int:
    """Count the tokens left after BPE merges (lowest rank first, then leftmost), in O(n log n)."""
    # Each token is stored at the index of its first byte. An empty sentinel guards both ends.
    tokens = [content[pos : pos + 1] for pos in range(len(content) + 1)]
    prev_pos = list(range(-1, len(content)))
    pairs = enumerate(zip(tokens, tokens[1:]))
    heap = sorted((ranks[pair], pos) for pos, pair in pairs if pair in ranks)
    n_tokens = len(content)
    while heap:
        rank, left = heapq.heappop(heap)
        right = left + len(tokens[left])
        if ranks.get((tokens[left], tokens[right])) != rank:
            continue
        next_pos = right + len(tokens[right])
        tokens[left], tokens[right], prev_pos[next_pos] = (
            tokens[left] + tokens[right],
            b"",
            left,
        )
        n_tokens -= 1
        for first, second in (prev_pos[left], left), (left, next_pos):
            if (rank := ranks.get((tokens[first], tokens[second]))) is not None:
                heapq.heappush(heap, (rank, first))
    return n_tokens


def _build_pre_token_patterns() -> tuple[str, str]:
    """Build the BMP-only and general pre-tokenization regexes.

    Character classes come from ``tokenizers``, whose Unicode version may differ from Python's.
    """
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype(np.uint32)
    all_chars = code_points.tobytes().decode("utf-32-le")
    char_classes = {
        name: to_code_points(
            normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(all_chars)
        )
        for name, pattern in {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}.items()
    }
    return tuple(
        _PRE_TOKEN_TEMPLATE.format(
            **{
                name: _format_code_point_ranges(members[members < end])
                for name, members in char_classes.items()
            }
        )
        for end in (_FIRST_ASTRAL, sys.maxunicode + 1)
    )


def _format_code_point_ranges(code_points: np.ndarray) -> str:
    runs = np.split(
        code_points, find_run_starts(code_points - np.arange(len(code_points)))[1:]
    )
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
