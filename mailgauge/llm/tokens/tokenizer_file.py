"""Text encoding with a byte-level tokenizer stored in the Hugging Face tokenizers JSON format."""

import json
from collections.abc import Iterator
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from mailgauge.llm.batches import flatten_bytes
from mailgauge.llm.tokens.words import encode_by_words, pack_ids
from mailgauge.session import register_module_by_value

register_module_by_value(__name__)

_EXPECTED_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON, validating that it uses byte-level splitting and preserves text."""
    tokenizer_json = Path(path).read_text("utf-8")
    config = json.loads(tokenizer_json)
    if (
        config["normalizer"]
        or not _EXPECTED_PRE_TOKENIZER.items()
        <= (config["pre_tokenizer"] or {}).items()
        or not all(token["special"] for token in config["added_tokens"])
        or config["model"].get("continuing_subword_prefix")
        or config["model"].get("end_of_word_suffix")
        or not all(
            chr(code_point) in config["model"]["vocab"]
            for code_point in _bytes_to_unicode()
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return tokenizer_json


def encode_with_tokenizer(
    tokenizer_json: str, texts: pa.Array | pa.ChunkedArray
) -> Iterator[pa.Array]:
    """Encode UTF-8 texts into batches of packed token IDs, treating special tokens as plain text."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    code_points = _bytes_to_unicode()
    token_lengths = _token_lengths(tokenizer.get_vocab(with_added_tokens=False))

    def encode_words(words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        # No byte maps to a space, so it is safe to use as the word delimiter.
        mapped_text = (
            np.insert(code_points[data], offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        tokens = chain.from_iterable(
            map(tokenizer.model.tokenize, mapped_text.split(" "))
        )
        ids = np.fromiter(map(attrgetter("id"), tokens), np.int64)
        return pack_ids(
            ids, token_lengths[ids].cumsum().searchsorted(offsets, side="right")
        )

    return encode_by_words(texts, encode_words)


def _token_lengths(vocabulary: dict[str, int]) -> np.ndarray:
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _bytes_to_unicode() -> np.ndarray:
    """Map visible Latin-1 bytes to themselves and all others to code points starting at U+0100."""
    invisible_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    code_points = np.arange(256, dtype="<u2")
    code_points[invisible_bytes] = range(256, 256 + len(invisible_bytes))
    return code_points
