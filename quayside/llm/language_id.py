"""Language identification with segmentation-marginalised unigrams.

A text is the sequence of its letter runs in lower case. A run may be cut into
pieces of a fixed public vocabulary in many ways. For each language every piece
has a probability, and a forward pass sums the products over all ways to cut the
run. The sum of the logarithms over all runs scores the language, so no single
segmentation has to be chosen.

Piece probabilities come from all labelled rows: the forward and backward sums
give the expected number of times each piece is used, weighted by how often a run
occurs in a language. They are added up per language and piece by Spark, so the
model's size is bounded by vocabulary times languages, whatever the size of the corpus.

Letters that the vocabulary lacks are pieces with a small fixed probability, and no
piece has a smaller one, however large the corpus. Runs of up to
``LONGEST_RUN`` letters are summed together; each longer one is summed on its own, in logarithms and
whole, at some 20 microseconds a letter. Texts that are null or have no
letter get the language ``und`` and score 0, as does every text if nothing was
learned. Between equally likely languages the first in the alphabet wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.token_ids import tokenizer_file
from quayside.llm.words import Words, sliced

LONGEST_RUN = 32
SLICE_BYTES = 6 << 20
UNSEEN = 1e-8  # least probability of any piece; the sum of LONGEST_RUN letters stays far above the smallest double
_RUN = regex.compile(r"\p{L}+|\n")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64(64 - 18)


def vocabulary_pieces(model_file: str | None = None) -> list[str]:
    """The pieces of a sentencepiece vocabulary that are made of letters, in lower case, the most frequent first."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file or tokenizer_file("piece_bpe_32k.model"))
    names = (model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size()))
    return [p for p in dict.fromkeys(names) if p.isalpha()]


class _Lattice:
    """All ways to cut letter runs into pieces: edges grouped by where in the run they end."""

    def __init__(self, runs: list[str], hashes: np.ndarray, piece_of: np.ndarray, known: np.ndarray, goes_on: np.ndarray):
        lengths = np.fromiter(map(len, runs), np.int64, len(runs))
        letters = np.frombuffer("".join(runs).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.first = np.cumsum(lengths + 1) - lengths - 1  # a run of n letters has n + 1 places
        self.last = self.first + lengths
        within = (np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
        place = (np.repeat(self.first, lengths) + within).astype(np.int32)
        left = np.repeat(lengths, lengths).astype(np.int32) - within
        steps, starts, pieces = [], [], []
        at, hashed, power = np.arange(len(letters)), letters, _BASE
        with np.errstate(over="ignore"):
            for size in range(1, LONGEST_RUN + 1):
                if size > 1:  # only from where the letters so far begin a longer piece
                    longer = np.flatnonzero(goes_on[hashed >> _TOP] & (left[at] >= size))
                    at = at[longer]
                    hashed = hashed[longer] + letters[at + (size - 1)] * power
                    power = power * _BASE
                if not len(at):
                    break
                maybe = np.flatnonzero(known[hashed >> _TOP])
                nearest = np.minimum(np.searchsorted(hashes, hashed[maybe]), len(hashes) - 1)
                hit = hashes[nearest] == hashed[maybe]
                found, piece = at[maybe[hit]], piece_of[nearest[hit]]
                if size == 1:  # every letter is a piece, known or not
                    vocabulary, letter = piece, found
                    found, piece = at, np.full(len(letters), len(hashes), np.int32)
                    piece[letter] = vocabulary
                steps.append(((within[found] + size) * (LONGEST_RUN + 1) + size).astype(np.uint16))
                starts.append(place[found])
                pieces.append(piece)
        step, starts, pieces = map(np.concatenate, (steps, starts, pieces))
        order = np.argsort(step, kind="stable")
        step, starts, pieces = step[order], starts[order], pieces[order]
        # edges of one step have different ends, so plain indexed addition is right
        cuts = np.flatnonzero(np.diff(step)) + 1
        parts = (np.split(x, cuts) for x in (starts, starts + step % (LONGEST_RUN + 1), pieces))
        self.steps = list(zip(*parts)) if len(step) else []
        self.places = int(self.last[-1]) + 1 if len(runs) else 0

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Summed probability up to each place; ``chance`` has a row for each piece."""
        total = np.zeros((self.places, *chance.shape[1:]))
        total[self.first] = 1
        for start, end, piece in self.steps:
            total[end] += total[start] * chance[piece]
        return total

    def backward(self, chance: np.ndarray) -> np.ndarray:
        total = np.zeros(self.places)
        total[self.last] = 1
        for start, end, piece in reversed(self.steps):
            total[start] += total[end] * chance[piece]
        return total


class Pieces:
    """A vocabulary that can be looked up for many substrings at once."""

    def __init__(self, names: list[str]):
        hashes, beginnings = np.zeros(len(names), np.uint64), set()
        for i, name in enumerate(names):
            hashed, power = 0, 1
            for letter in name:
                beginnings.add(hashed)
                hashed, power = (hashed + (ord(letter) + 1) * power) % (1 << 64), power * int(_BASE) % (1 << 64)
            hashes[i] = hashed
        order = np.argsort(hashes)
        self.names, self.hashes, self.piece_of = names, hashes[order], order.astype(np.int32)
        # by the highest 18 bits of a hash; most substrings are no piece, and few begin a longer one
        self.known, self.goes_on = np.zeros(1 << 18, bool), np.zeros(1 << 18, bool)
        self.known[hashes >> _TOP] = True
        self.goes_on[np.array(list(beginnings), np.uint64) >> _TOP] = True

        self.number = {name: i for i, name in enumerate(names)}
        self.longest = max(map(len, names), default=1)

    def lattice(self, runs: list[str]) -> _Lattice:
        """The lattice of all runs; a run of over ``LONGEST_RUN`` letters is represented by its first letter only."""
        short = [r if len(r) <= LONGEST_RUN else r[0] for r in runs]
        return _Lattice(short, self.hashes, self.piece_of, self.known, self.goes_on)

    def _ending(self, run: str, end: int) -> tuple[np.ndarray, list[int]]:
        """(beginnings, pieces) of all pieces of a run that end at a place."""
        starts, pieces = [end - 1], [self.number.get(run[end - 1], len(self.names))]
        for start in range(end - 2, max(end - self.longest, 0) - 1, -1):
            piece = self.number.get(run[start:end])
            if piece is not None:
                starts.append(start)
                pieces.append(piece)
        return np.array(starts), pieces

    def log_sum(self, run: str, log_chance: np.ndarray) -> np.ndarray:
        """Logarithm of the summed probability of all ways to cut one run, in each column of ``log_chance``."""
        total = np.zeros((self.longest, *log_chance.shape[1:]))  # of the last places only
        for end in range(1, len(run) + 1):
            starts, pieces = self._ending(run, end)
            total[end % self.longest] = np.logaddexp.reduce(total[starts % self.longest] + log_chance[pieces])
        return total[len(run) % self.longest]

    def expected(self, run: str, log_chance: np.ndarray) -> np.ndarray:
        """How often each piece is used on average over all ways to cut one run."""
        before, after = np.zeros(len(run) + 1), np.full(len(run) + 1, -np.inf)
        after[-1] = 0
        for end in range(1, len(run) + 1):
            starts, pieces = self._ending(run, end)
            before[end] = np.logaddexp.reduce(before[starts] + log_chance[pieces])
        times = np.zeros(len(log_chance))
        for end in range(len(run), 0, -1):
            starts, pieces = self._ending(run, end)
            onward = log_chance[pieces] + after[end]
            times[pieces] += np.exp(before[starts] + onward - before[-1])
            after[starts] = np.logaddexp(after[starts], onward)
        return times


def _letter_runs(words: Words) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(distinct runs, run of each occurrence, distinct word of each occurrence)."""
    lines = "\n".join(words.distinct.to_pylist()).lower()  # no word has a line end
    found = pa.array(["\n", *_RUN.findall(lines)], pa.string()).dictionary_encode()
    codes = found.indices.to_numpy()[1:].astype(np.int64)
    word_of = np.cumsum(codes == 0)
    return found.dictionary.to_pylist()[1:], codes[codes > 0] - 1, word_of[codes > 0]


def learn(labelled: DataFrame, names: list[str] | None = None) -> "Model":
    """Fit piece probabilities on all rows of ``labelled`` (text, lang); rows without either are left out."""
    names = names or vocabulary_pieces()

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(names)
        prior = 1 / (np.arange(len(names) + 1) + 10.0)  # the vocabulary is in order of frequency
        prior[-1] = UNSEEN
        prior /= prior.sum()
        totals: dict[str, np.ndarray] = {}
        for batch in sliced(batches, limit=SLICE_BYTES):
            words = Words(batch["text"])
            langs = batch["lang"].dictionary_encode()
            runs, run_of, word_of = _letter_runs(words)
            if not runs:
                continue
            lang_of_word = langs.indices.to_numpy()[words.text_of_word()]
            used = np.bincount(lang_of_word * len(words.distinct) + words.codes,
                               minlength=len(langs.dictionary) * len(words.distinct)).reshape(-1, len(words.distinct))
            lattice = pieces.lattice(runs)
            before, after = lattice.forward(prior), lattice.backward(prior)
            run_at = np.repeat(np.arange(len(runs)), lattice.last - lattice.first + 1)
            start, end, piece = map(np.concatenate, zip(*lattice.steps))
            share = before[start] * prior[piece] * after[end] / before[lattice.last][run_at[start]]
            long = {k: pieces.expected(run, np.log(prior)) for k, run in enumerate(runs) if len(run) > LONGEST_RUN}
            for row, lang in enumerate(langs.dictionary.to_pylist()):
                times = np.bincount(run_of, used[row][word_of], minlength=len(runs))
                once = sum(times[k] * used_pieces for k, used_pieces in long.items())
                times[list(long)] = 0
                counts = (np.bincount(piece, share * times[run_at[start]], minlength=len(names) + 1) + once)[: len(names)]
                totals[lang] = totals.get(lang, 0) + counts
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(counts[seen])],
                                             names=["lang", "piece", "times"])

    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    sums = rows.mapInArrow(expected, "lang string, piece long, times double").groupBy("lang", "piece").agg(F.sum("times").alias("times"))
    found = sums.toPandas()  # at most one row for each language and piece of the vocabulary
    langs = sorted(found["lang"].unique())
    times = np.zeros((len(names) + 1, len(langs)))
    times[found["piece"], found["lang"].map({x: i for i, x in enumerate(langs)})] = found["times"]
    return Model(names, langs, chances(times))


def chances(times: np.ndarray) -> np.ndarray:
    """Piece probabilities from how often each piece (row; the last is any other letter) is used in each language (column)."""
    chance = np.maximum((times + 0.01) / (times.sum(axis=0) + 0.01 * len(times)), UNSEEN)
    chance[-1] = UNSEEN
    return chance


class Model:
    """Piece probabilities by language; ``chance`` has a row for each piece and a column for each language."""

    def __init__(self, names: list[str], langs: list[str], chance: np.ndarray):
        self.names, self.langs, self.chance = names, langs, chance

    def scores(self, pieces: Pieces, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(language of each text or -1, share of its probability among all languages)."""
        words = Words(texts)
        runs, run_of, word_of = _letter_runs(words)
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        if not runs or not self.langs:
            return best, score
        lattice = pieces.lattice(runs)
        of_run = np.log(lattice.forward(self.chance)[lattice.last])
        for k, run in enumerate(runs):
            if len(run) > LONGEST_RUN:
                of_run[k] = pieces.log_sum(run, np.log(self.chance))
        text_of = words.text_of_word()
        lettered = np.bincount(word_of, minlength=len(words.distinct)) > 0
        has_letter = np.bincount(text_of, lettered[words.codes], minlength=len(texts)) > 0
        total = np.empty((len(texts), len(self.langs)))
        for k in range(len(self.langs)):
            of_word = np.bincount(word_of, of_run[run_of, k], minlength=len(words.distinct))
            total[:, k] = np.bincount(text_of, of_word[words.codes], minlength=len(texts))
        top = total.max(axis=1)
        best[has_letter] = total.argmax(axis=1)[has_letter]
        score[has_letter] = 1 / np.exp(total - top[:, None]).sum(axis=1)[has_letter]
        return best, score

    def predict(self, text: Column | str) -> Column:
        """A struct (lang_pred, score) for a text column."""
        model = self

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predicted(texts: pa.Array) -> pa.Array:
            pieces = _pieces(tuple(model.names))
            langs, scores = [], []
            for part in sliced([pa.RecordBatch.from_arrays([texts], names=["text"])], limit=SLICE_BYTES):
                best, score = model.scores(pieces, part["text"])
                langs += [model.langs[b] if b >= 0 else "und" for b in best]
                scores += score.tolist()
            return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

        return predicted(text)


@lru_cache(maxsize=1)
def _pieces(names: tuple[str, ...]) -> Pieces:
    return Pieces(list(names))


def held_out(doc_id: Column | str) -> Column:
    """A third of all ids, told apart by a checksum, that no model learns from; a null id isn't held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) per row, by a model of the labelled rows that aren't held out."""
    model = learn(docs.where(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), model.predict("text").alias("_p")).select(
        "doc_id", "held_out", "_p.lang_pred", "_p.score")
