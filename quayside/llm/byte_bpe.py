"""Byte-level BPE with ranks from a file: encoding and decoding as DuckDB queries in each task.

The split pattern cuts texts into pieces that are encoded separately. Equal pieces
of a slice are encoded once. A piece that the vocabulary has as a whole is its id.
The others start as one row for each byte (piece, position, id). A recursive query
joins neighbouring rows with the merge table (left id, right id, merged id, which is
also the rank) and contracts the leftmost pair of lowest rank of every piece, until no
piece has a pair left. In pieces of more than ``SHORT`` bytes the pairs equal to that
one are contracted in the same step, so that a word of many thousand letters takes few
steps; the result is the same, as a contraction makes no pair of a lower rank. Decoding is an ordered aggregation of the ids' bytes.

Null texts count as empty. Every row gives a row; further columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.token_ids import SplitTexts, gathered, tokenizer_file
from quayside.llm.words import sliced

PIECES_AT_A_TIME = 50_000  # with STEPS_AT_A_TIME this bounds the rows that a recursive query holds
STEPS_AT_A_TIME = 24
IDS_AT_A_TIME = 500_000  # decoded by one query; a longer text is decoded whole
SHORT = 64
SLICE_BYTES = 16 << 20  # the larger a slice, the fewer distinct pieces for each text

#: A row for each piece with the list of its ids; each step joins a row for each position with the merge table.
CONTRACT_SHORT = """
WITH RECURSIVE state(step, piece, ids) AS (
    SELECT 0, piece, list(id ORDER BY place) FROM start GROUP BY piece
    UNION ALL
    SELECT step + 1, piece, ids[: at_ - 1] || [lowest]::INTEGER[] || ids[at_ + 2 :]
    FROM (
        SELECT step, piece, any_value(ids) AS ids, min(m.id::BIGINT << 32 | nth) AS best, best >> 32 AS lowest, best & 4294967295 AS at_
        FROM (SELECT *, unnest(range(1, len(ids))) AS nth FROM state)
        JOIN merges m ON m.first = ids[nth] AND m.second = ids[nth + 1]
        GROUP BY step, piece
    )
)
SELECT piece, arg_max(ids, step) AS ids FROM state GROUP BY piece ORDER BY piece
"""

#: The same for pieces of any length: a row for each position, and all pairs equal to the chosen one in one step.
CONTRACT_LONG = f"""
WITH RECURSIVE state(step, piece, place, id) AS (
    SELECT 0, piece, place, id FROM start
    UNION ALL
    SELECT step + 1, piece, place, CASE WHEN chosen THEN lowest ELSE id END
    FROM (
        SELECT *, lag(chosen, 1, false) OVER (PARTITION BY piece ORDER BY place) AS taken
        FROM (
            -- in a run of overlapping pairs every other one is contracted, from the left
            SELECT *, pair IS NOT DISTINCT FROM lowest
                AND (nth - max(CASE WHEN pair IS DISTINCT FROM lowest THEN nth ELSE 0 END)
                    OVER (PARTITION BY piece ORDER BY place ROWS UNBOUNDED PRECEDING)) % 2 = 1 AS chosen
            FROM (
                SELECT s.*, m.id AS pair, min(m.id) OVER (PARTITION BY s.piece) AS lowest
                FROM (
                    SELECT *, lead(id) OVER (PARTITION BY piece ORDER BY place) AS following,
                        row_number() OVER (PARTITION BY piece ORDER BY place) AS nth
                    FROM state WHERE step < {STEPS_AT_A_TIME}
                ) s
                LEFT JOIN merges m ON m.first = s.id AND m.second = s.following
            )
            WHERE lowest IS NOT NULL
        )
    )
    WHERE NOT taken
)
SELECT piece, place, id, step FROM (SELECT *, max(step) OVER (PARTITION BY piece) AS final FROM state)
WHERE step = final ORDER BY piece, place
"""

DECODE = """
SELECT r.doc, string_agg(v.bytes_hex, '' ORDER BY r.place) AS bytes_hex
FROM ids r JOIN vocabulary v USING (id) GROUP BY r.doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """A vocabulary and its merge table in a DuckDB database in memory."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        merges = [(self.ranks[t[:k]], self.ranks[t[k:]], rank) for t, rank in self.ranks.items() for k in range(1, len(t))
                  if t[:k] in self.ranks and t[k:] in self.ranks]
        first, second, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._table("merges", {"first": first, "second": second, "id": merged})
        self._table("vocabulary", {"id": np.array(list(self.ranks.values()), np.int32), "bytes_hex": [t.hex() for t in self.ranks]})
        self.bytes_of = np.zeros(256, np.int32)
        for byte in range(256):
            self.bytes_of[byte] = self.ranks[bytes([byte])]

    def _table(self, name: str, columns: dict) -> None:
        rows = pa.table(columns)
        self.db.register("rows_in", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM rows_in")
        self.db.unregister("rows_in")

    def _contracted(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids in a row, number of ids by piece)."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        rows = {"piece": np.repeat(np.arange(len(pieces), dtype=np.int32), lengths), "place": place.astype(np.int32),
                "id": self.bytes_of[np.frombuffer(b"".join(pieces), np.uint8)]}
        if lengths.max() <= SHORT:
            self._table("start", rows)
            found = self.db.sql(CONTRACT_SHORT).to_arrow_table()["ids"].combine_chunks()
            return found.flatten().to_numpy().astype(np.uint32), found.value_lengths().to_numpy().astype(np.int64)
        done = []
        while len(rows["piece"]):
            self._table("start", rows)
            found = {k: np.asarray(v) for k, v in self.db.execute(CONTRACT_LONG).fetchnumpy().items()}
            going = found.pop("step") == STEPS_AT_A_TIME
            done.append({k: v[~going] for k, v in found.items()})
            rows = {k: v[going] for k, v in found.items()}
        piece, ids = (np.concatenate([d[k] for d in done]) for k in ("piece", "id"))
        return ids[np.argsort(piece, kind="stable")].astype(np.uint32), np.bincount(piece, minlength=len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds) of all texts."""
        split = SplitTexts(texts)
        pieces = [p.encode() for p in split.distinct]
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int64)
        lengths = np.ones(len(pieces), np.int64)
        rest = np.flatnonzero(whole < 0)
        rest = rest[np.argsort([len(pieces[k]) for k in rest], kind="stable")]  # pieces of like length end together
        short = sum(len(pieces[k]) <= SHORT for k in rest)
        cuts = [*range(0, short, PIECES_AT_A_TIME), *range(short, len(rest), PIECES_AT_A_TIME), len(rest)]
        order, pools = [np.flatnonzero(whole >= 0)], [whole[whole >= 0]]
        for some in (rest[a:b] for a, b in zip(cuts, cuts[1:])):
            ids, lengths[some] = self._contracted([pieces[k] for k in some])
            order.append(some)
            pools.append(ids)
        order, pool = np.concatenate(order), np.concatenate(pools).astype(np.uint32)
        starts = np.empty(len(pieces), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return split.ids(gathered(pool, starts, lengths), lengths)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes of each run of ids."""
        out = [b""] * (len(bounds) - 1)
        first = 0
        while first < len(out):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + IDS_AT_A_TIME, side="right")) - 1)
            some = np.arange(bounds[first], bounds[last])
            self._table("ids", {"doc": np.repeat(np.arange(first, last), np.diff(bounds[first : last + 1])), "place": some,
                                "id": ids[some].astype(np.int32)})
            for doc, text in self.db.execute(DECODE).fetchall():
                out[doc] = bytes.fromhex(text)
            first = last
        return out


@lru_cache(maxsize=1)
def _encoder(path: str, process: int) -> Encoder:
    return Encoder(path)


def encode_and_decode(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) per row of ``docs`` (doc_id, text).

    The digests are of the decimal ids joined by commas and of the bytes that the ids decode to.
    """
    path = ranks or tokenizer_file("byte_bpe_multi_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path, os.getpid())
        names = np.array([str(i) for i in range(max(encoder.ranks.values()) + 1)], object)
        for batch in sliced(batches, limit=SLICE_BYTES):
            ids, bounds = encoder.encode(batch["text"])
            decoded = encoder.decode(ids, bounds)
            written = [",".join(names[ids[a:b]]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(bounds)), pa.array([hashlib.sha256(w.encode()).hexdigest() for w in written]),
                 pa.array([hashlib.sha256(d).hexdigest() for d in decoded])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
