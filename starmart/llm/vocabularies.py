"""Public tokenizers, loaded from their vocabulary files."""

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from importlib.metadata import version
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmart.llm.batches import (
    SPACE,
    to_byte_buffer,
    lengths_to_offsets,
    from_byte_buffer,
)

# Pre-tokenization regex for byte-level BPE. Rank files do not include the pattern.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Larger slices have a lower proportion of distinct words to encode.
SLICE_BYTES = 16 << 20

# Possible second-to-last UTF-8 bytes of a non-ASCII whitespace character.
_WIDE_SPACE_BYTES = list(b"\x80\x81\x9a\xc2")
_WORDS_PER_CALL = 256


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a `.tiktoken` file into a mapping from token to id."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }


class _TokenizerBackend(NamedTuple):
    """A loaded tokenizer. `token_bytes`, each token's size, is set if it pre-tokenizes with `BYTE_LEVEL_PATTERN`."""

    encode: Callable[[str], Sequence[int]]
    n_ids: int
    end_id: int
    token_bytes: np.ndarray | None = None


def _load_tokenizers(content: bytes) -> _TokenizerBackend:
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    # Disable parallelism, as Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocab = tokenizer.get_vocab()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocab.keys() >= set(ByteLevel.alphabet())
        and not any(
            getattr(tokenizer.model, affix, None)
            for affix in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token.lstrip
            or token.rstrip
            or " " in token.content
            or not token.content.isascii()
            for token in added_tokens
        )
    )

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    sizes = _token_sizes_by_id(vocab)
    return _TokenizerBackend(
        encode,
        len(sizes),
        vocab.get("<|endoftext|>", len(sizes)),
        sizes if is_byte_level else None,
    )


def _load_tiktoken(content: bytes) -> _TokenizerBackend:
    import tiktoken

    # Matching whitespace in blocks is equivalent, but avoids a regex stack overflow on very long runs.
    pattern = BYTE_LEVEL_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{128})*\s+(?!\S)")
    ranks = parse_ranks(content)
    tokenizer = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    sizes = _token_sizes_by_id(ranks)
    return _TokenizerBackend(tokenizer.encode_to_numpy, len(sizes), len(sizes), sizes)


def _load_sentencepiece(content: bytes) -> _TokenizerBackend:
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=content)
    vocab_size = tokenizer.vocab_size()
    return _TokenizerBackend(
        tokenizer.encode,
        vocab_size,
        tokenizer.eos_id() if tokenizer.eos_id() >= 0 else vocab_size,
    )


_TOKENIZER_LOADERS = {
    ".json": ("tokenizers", _load_tokenizers),
    ".tiktoken": ("tiktoken", _load_tiktoken),
    ".model": ("sentencepiece", _load_sentencepiece),
}


class TextEncoder:
    """A tokenizer loaded from a `.json`, `.tiktoken` or `.model` file, backed by that format's native library.

    It stores the file's content, so executors need no copy of the file and use exactly the version identified by
    `digest`. No special tokens are added, and nothing is truncated or padded.
    """

    def __init__(self, path: str):
        self._suffix = Path(path).suffix
        if self._suffix not in _TOKENIZER_LOADERS:
            raise ValueError(
                f"A vocabulary file must end in one of {', '.join(_TOKENIZER_LOADERS)}: {path}"
            )
        self._content = Path(path).read_bytes()

    def __getstate__(self) -> dict:
        return {"_suffix": self._suffix, "_content": self._content}

    @property
    def digest(self) -> str:
        """The SHA-256 of the vocabulary file and the backend library's name and version."""
        library, _ = _TOKENIZER_LOADERS[self._suffix]
        return hashlib.sha256(
            f"{library} {version(library)}\n".encode() + self._content
        ).hexdigest()

    @property
    def end_id(self) -> int:
        """The end-of-document token id: the vocabulary's EOS id, or the first unused id if it has none."""
        return self._backend.end_id

    @cached_property
    def id_type(self) -> np.dtype:
        """The narrowest unsigned dtype that holds every token id."""
        return np.dtype(np.uint16 if self._backend.n_ids < 1 << 16 else np.uint32)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Encode each full text as token ids.

        A byte-level tokenizer never merges across word boundaries, so each distinct word is encoded only once.
        """
        if self._backend.token_bytes is None:
            return self._encode_each(texts.to_pylist())
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in concatenated chunks, starting a new chunk wherever adjacent words could merge."""
        data, word_offsets = to_byte_buffer(words)
        is_boundary = ~_word_end_mask(data)[word_offsets]
        is_boundary[::_WORDS_PER_CALL] = True
        ids = self._encode_each(
            map(
                bytes.decode,
                from_byte_buffer(data, word_offsets[is_boundary]).to_pylist(),
            )
        ).values
        token_offsets = lengths_to_offsets(self._backend.token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), ids
        )

    def _encode_each(self, texts: Iterable[str]) -> pa.LargeListArray:
        rows = [np.array(self._backend.encode(text), self.id_type) for text in texts]
        ids = np.concatenate([np.empty(0, self.id_type), *rows])
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets([len(row) for row in rows]), ids
        )

    @cached_property
    def _backend(self) -> _TokenizerBackend:
        _, load = _TOKENIZER_LOADERS[self._suffix]
        return load(self._content)


def _token_sizes_by_id(vocab: dict[bytes | str, int]) -> np.ndarray:
    return np.bincount(list(vocab.values()), [len(token) for token in vocab]).astype(
        np.int32
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to `len(data)`, true where a space follows a character known not to be whitespace."""
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = (data[1:] == SPACE) & (data[:-1] > SPACE)
    multibyte_ends = np.flatnonzero(is_word_end[1:] & (data > 127)) + 1
    is_word_end[multibyte_ends] = ~np.isin(data[multibyte_ends - 2], _WIDE_SPACE_BYTES)
    return is_word_end
