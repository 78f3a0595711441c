"""A byte-level BPE vocabulary, loaded from the tokenizers library's JSON format."""

import json
from dataclasses import dataclass
from typing import Self

from logscope.errors import InputError

# The format maps printable Latin-1 bytes to themselves, and all others to U+0100, U+0101, ...
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
_UNICODE_TO_BYTE = {0x100 + index: byte for index, byte in enumerate(_UNPRINTABLE)}


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by rank: the 256 single bytes, followed by the merges in priority order.

    tokens: each token's bytes.
    halves: the ranks of the left and right tokens of each merge.
    ids: each token's id in the tokenizer file.
    special_ids: the ids of special tokens, which encode to a single token wherever they occur.
    """

    tokens: list[bytes]
    halves: dict[int, tuple[int, int]]
    ids: list[int]
    special_ids: dict[bytes, int]

    @classmethod
    def from_json(cls, content: str) -> Self:
        """Parse tokenizer JSON. Raises InputError for unsupported settings that affect encoding.

        Truncation and padding settings are ignored: texts are always encoded in full.
        """
        config = json.loads(content)
        _require_plain_byte_level(config)
        vocab = {
            _token_to_bytes(token): id_
            for token, id_ in config["model"]["vocab"].items()
        }
        ranks = {bytes([byte]): byte for byte in range(0x100)}
        merge_pairs = {}
        for merge in config["model"]["merges"]:
            left, right = map(
                _token_to_bytes, merge.split(" ") if isinstance(merge, str) else merge
            )
            if left + right in ranks or left not in ranks or right not in ranks:
                raise InputError(
                    f"the merge {merge!r} does not make a new token of earlier ones"
                )
            merge_pairs[len(ranks)] = ranks[left], ranks[right]
            ranks[left + right] = len(ranks)
        if not ranks.keys() <= vocab.keys():
            raise InputError(
                "the vocabulary lacks some single bytes or results of merges"
            )
        added_tokens = config.get("added_tokens", [])
        special_ids = {token["content"].encode(): token["id"] for token in added_tokens}
        return cls(
            list(ranks), merge_pairs, [vocab[token] for token in ranks], special_ids
        )


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "a normalizer": config.get("normalizer"),
        "a split other than the byte-level one": pre_tokenizer.get("type")
        != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        "added tokens that depend on their surroundings": any(
            token.get(option)
            for token in config.get("added_tokens", [])
            for option in ("single_word", "lstrip", "rstrip")
        ),
    } | {option: model.get(option) for option in model_options}
    if found := [name for name, is_used in unsupported.items() if is_used]:
        raise InputError(
            f"the tokenizer uses what is not supported: {', '.join(found)}"
        )
