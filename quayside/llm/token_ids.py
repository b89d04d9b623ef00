"""Token ids of many texts at once with the tokenizers library.

The split pattern of byte-level vocabularies never joins what stands before a
space with what follows it, if the space comes right before a visible character.
Texts are therefore cut at such spaces, the pattern splits each distinct chunk of a
slice once, each distinct piece is encoded once, and the ids are put together again by
numpy.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: A space that isn't followed by a visible character; such texts are cut more carefully.
_UNSAFE = r" ([\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|$)"
_CUT = re.compile(r" (?=\S)")
#: How byte-level vocabularies split a text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(SPLIT_PATTERN)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` given by start and length, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Each text as codes of chunks: (codes, bounds of each text, chunk by code); joined chunks are the text."""
    texts = pc.fill_null(texts, "")
    unsafe = pc.match_substring_regex(texts, _UNSAFE).to_numpy(zero_copy_only=False)
    order = np.argsort(unsafe, kind="stable")
    cut = [_CUT.split(t) for t in texts.filter(pa.array(unsafe)).to_pylist()]
    plain = pc.split_pattern(texts.filter(pa.array(~unsafe)), " ")
    counts = np.concatenate([pc.list_value_length(plain).to_numpy(zero_copy_only=False), [len(c) for c in cut]]).astype(np.int64)
    coded = pa.concat_arrays([plain.flatten(), pa.array(list(chain.from_iterable(cut)), plain.type.value_type)]).dictionary_encode()
    codes, parts = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.to_pylist()

    starts = np.cumsum(counts) - counts
    first = codes[starts]  # every text has a chunk; only the first one has no space before it
    opening, where = np.unique(first, return_inverse=True)
    codes[starts] = len(parts) + where
    back = np.argsort(order, kind="stable")
    codes = gathered(codes, starts[back], counts[back])
    return codes, np.concatenate([[0], np.cumsum(counts[back])]), [" " + p for p in parts] + [parts[c] for c in opening]


class SplitTexts:
    """Texts as runs of pieces of the split pattern: ``codes`` into ``distinct``, and ``bounds`` of each text's pieces."""

    def __init__(self, texts: pa.Array):
        chunk_codes, chunk_bounds, parts = chunks(texts)
        split = [_SPLIT.findall(p) for p in parts]
        coded = pa.array(list(chain.from_iterable(split)), pa.string()).dictionary_encode()
        self.distinct = coded.dictionary.to_pylist()
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        starts = np.cumsum(lengths) - lengths
        self.codes = gathered(coded.indices.to_numpy(zero_copy_only=False), starts[chunk_codes], lengths[chunk_codes])
        self.bounds = np.concatenate([[0], np.cumsum(lengths[chunk_codes])])[chunk_bounds]

    def ids(self, pool: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds) of all texts, from the ids of the distinct pieces in a row and their number by piece."""
        starts = np.cumsum(lengths) - lengths
        ends = np.concatenate([[0], np.cumsum(lengths[self.codes])])
        return gathered(pool, starts[self.codes], lengths[self.codes]), ends[self.bounds]


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """(ids, bounds): the ids of all texts in a row as unsigned 32-bit integers, and where each text's ids begin and end.

    ``path`` is a byte-level vocabulary of the tokenizers library with the usual split pattern.
    """
    if not len(texts):
        return np.empty(0, np.uint32), np.zeros(1, np.int64)
    split = SplitTexts(texts)
    pieces, tokenize = _byte_names(split.distinct), _tokenizer(path).model.tokenize
    found = [[token.id for token in tokenize(p)] for p in pieces]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return split.ids(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths)


def _byte_names(pieces: list[str]) -> list[str]:
    """Byte-level vocabularies write each byte as a visible character: itself, or the next free one from 256 on."""
    space = chr(_VISIBLE[32])
    return [p.replace(" ", space) if p.isascii() and p.isprintable() else p.encode().decode("latin-1").translate(_VISIBLE)
            for p in pieces]


_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_VISIBLE = {b: 256 + k for k, b in enumerate(_HIDDEN)}


def with_end(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with the id ``end`` after each text."""
    return np.insert(ids, bounds[1:], end).astype(np.uint32), bounds + np.arange(len(bounds))
