"""Byte-level BPE vocabularies, read from rank files or tokenizer JSON files."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from hoopstats.llm.arrays import offsets_from_sizes
from hoopstats.llm.merges import Merges

# Standard pre-tokenization pattern for byte-level BPE. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and digits added after Unicode 16. The regex package recognizes them, but the tokenizer
# libraries do not, and split them like punctuation.
_RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
)
# The first character class is only there to speed up the search.
_RECENT_CHARACTER = re.compile(rf"[^\x00-\xff](?<=[{_RECENT_RANGES}])")


class Vocabulary:
    """A mapping from token ids to bytes, together with the BPE merge rules.

    Attributes:
        tokens: Token bytes indexed by id; null for unused ids.
        atomic: Same as ``tokens``, but null for tokens that can only be produced by merging. A pre-token that equals
            an atomic token maps directly to that token, bypassing the merge rules.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Merges,
        pattern: str = SPLIT_PATTERN,
        specials: Sequence[str] = (),
        all_atomic: bool = False,
    ):
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )
        is_special = pc.is_in(self.tokens, pa.array(specials, pa.binary()))
        self.atomic = (
            self.tokens if all_atomic else pc.if_else(is_special, self.tokens, None)
        )
        self._merges = merges
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        self._pattern = regex.compile(pattern)
        special_pattern = "|".join(
            map(re.escape, sorted(specials, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern})") if specials else None

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts as a dictionary-encoded binary array, and each text's offsets into it."""
        split_texts = [
            pa.array(self._split(text or ""), pa.binary()) for text in texts.to_pylist()
        ]
        return pa.concat_arrays(split_texts).dictionary_encode(), offsets_from_sizes(
            np.fromiter(map(len, split_texts), np.int64)
        )

    def merged(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply the BPE merges to the bytes of each pre-token and return the resulting token ids."""
        data = np.frombuffer(b"".join(pre_tokens.to_pylist()), np.uint8)
        ids, bounds = self._merges.apply(
            self._byte_ids[data],
            offsets_from_sizes(pc.binary_length(pre_tokens).to_numpy()),
        )
        return pa.ListArray.from_arrays(bounds, ids.astype(np.int32))

    def _split(self, text: str) -> list[str]:
        pre_tokens = []
        for i, part in enumerate(
            self._special.split(text) if self._special else [text]
        ):
            masked, n_masked = _RECENT_CHARACTER.subn("\N{REPLACEMENT CHARACTER}", part)
            if i % 2:
                pre_tokens.append(part)
            elif n_masked:
                pre_tokens += [
                    part[match.start() : match.end()]
                    for match in self._pattern.finditer(masked)
                ]
            else:
                pre_tokens += self._pattern.findall(part, concurrent=False)
        return pre_tokens


def read_rank_file(path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a vocabulary in tiktoken format: each line has a base64-encoded token and its rank, which is also its id.

    Two adjacent tokens merge if their concatenation is a token. There are no special tokens. ``pattern`` must have no
    capturing group.
    """
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    rules = (
        (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    )
    return Vocabulary(
        ranks, Merges(rules, range(max(ranks.values()) + 1)), pattern, all_atomic=True
    )


def read_tokenizer_file(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a Hugging Face tokenizers JSON file.

    Added tokens match anywhere in a text, as they do by default in that library. Settings that would modify the
    text before pre-tokenization are rejected.
    """
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported = (
        model.get("type") != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        config.get("normalizer"),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token.get(name)
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    )
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    vocab = model["vocab"]
    specials = {token["content"]: token["id"] for token in added_tokens}
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    rules = (
        (vocab[left], vocab[right], rank) for rank, (left, right) in enumerate(pairs)
    )
    merges = Merges(rules, [vocab[left + right] for left, right in pairs])
    char_to_byte = _unicode_to_bytes()
    ids = {
        bytes(map(char_to_byte.get, token)): token_id
        for token, token_id in vocab.items()
        if token not in specials
    }
    ids |= {token.encode(): token_id for token, token_id in specials.items()}
    return Vocabulary(
        ids,
        merges,
        specials=list(specials),
        all_atomic=model.get("ignore_merges", False),
    )


def _unicode_to_bytes() -> dict[str, int]:
    """Map the characters used in JSON vocabularies back to bytes.

    Visible Latin-1 bytes represent themselves; the rest are assigned consecutive code points starting at U+0100.
    """
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + i): byte for i, byte in enumerate(remapped)
    }
