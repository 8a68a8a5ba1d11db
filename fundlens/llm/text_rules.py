"""Split text into words using the normaliser and pre-tokeniser defined in a tokenizer file."""

import json
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

# Printable Latin characters. They are already NFC-normalised and stable across Unicode versions.
LATIN = "!-~¡-ſ"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

_LOWERCASE_NORMALISER = {"type": "Lowercase"}
_LATIN_NOOP_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def make_word_splitter(definition: dict) -> Callable[[str], list[str]]:
    """Create a function that splits any text into words in the vocabulary's representation."""
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    tokenizer = Tokenizer.from_str(
        json.dumps({**definition, "added_tokens": [], "model": empty_model})
    )
    normaliser = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def split_words(text: str) -> list[str]:
        text = normaliser.normalize_str(text) if normaliser else text
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    return split_words


def make_latin_splitter(definition: dict) -> Callable[[str], list[str]] | None:
    """Create a fast-path splitter for ``LATIN`` text if the rules reduce to a regex and lowercasing.

    The splitter returns the words and each space between them, without applying ``to_byte_level``.
    """
    normalisers = _pipeline_steps(definition["normalizer"], "normalizers")
    if any(
        step not in (_LOWERCASE_NORMALISER, *_LATIN_NOOP_NORMALISERS)
        for step in normalisers
    ):
        return None
    match _pipeline_steps(definition["pre_tokenizer"], "pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": word_pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(word_pattern).groups:
            pattern = regex.compile(f" |{word_pattern}")
            return lambda text: pattern.findall(
                text.lower() if _LOWERCASE_NORMALISER in normalisers else text
            )
    return None


def to_byte_level(word: str) -> str:
    """Convert a word to its byte-level vocabulary representation."""
    return word.encode().decode("latin-1").translate(BYTE_TO_UNICODE)


def _pipeline_steps(config: dict | None, steps_key: str) -> list[dict]:
    return config.get(steps_key, [config]) if config else []
