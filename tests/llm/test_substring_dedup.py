"""Window removal against a brute-force version on made-up documents."""

import hashlib
import random
import re

from quayside.llm.substring_dedup import remove_repeated_windows, removal_digests


def brute(docs, size):
    split = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in docs}
    seen, out = set(), {}
    for d in sorted(split):
        words, gone = split[d], set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone |= set(range(i, i + size))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[d] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def made_up_docs(seed=1):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "bé", "c d", "e\x1cf", "zz", "q", "w,", "x", "y", "né"]) + str(rng.randint(0, 9))
    passages = [[word() for _ in range(60)] for _ in range(3)]
    docs = [(1, None), (2, ""), (3, " \t\n"), (4, "one word"), (5, "ab " * 300)]
    for d in range(6, 60):
        words = [word() for _ in range(rng.randint(0, 80))]
        at = rng.randint(0, len(words))
        if d % 3 == 0:
            passage = rng.choice(passages)
            words[at:at] = passage[rng.randint(0, 10) : rng.randint(25, 60)]
        docs.append((d, rng.choice([" ", "\n", " \t "]).join(words)))
    docs += [(100 + i, docs[20][1]) for i in range(30)]
    rng.shuffle(docs)
    return docs


def test_equals_brute_force(spark):
    docs = made_up_docs()
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    for size in (20, 8):
        got = {r[0]: tuple(r)[1:] for r in removal_digests(frame, size).collect()}
        assert got == brute(docs, size)


def test_a_full_sketch_loses_nothing(spark):
    docs = made_up_docs(2)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r["row"]["doc_id"]: r["n_removed"] for r in remove_repeated_windows(frame, lines=1, max_sketch_bytes=1).collect()}
    assert got == {d: r[1] for d, r in brute(docs, 20).items()}


def test_repeated_rows_null_ids_and_more_columns(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(7, text, 1, "x"), (7, text, 2, "y"), (None, text + " end", 3, "z"), (9, "short", 4, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_words int, marks string")
    got = sorted((r["row"]["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in remove_repeated_windows(frame).collect())
    assert got == [(0, 41, 0), (7, 40, 40), (7, 40, 40), (9, 1, 0)]


def test_untouched_texts_keep_their_white_space(spark):
    text = "  two\n\nlines \t" + " ".join(map(str, range(30)))
    got = remove_repeated_windows(spark.createDataFrame([(1, text), (2, text + " end")], "doc_id long, text string")).collect()
    assert {r["row"]["doc_id"]: r["kept_text"] for r in got} == {1: text, 2: "end"}


def test_empty_table(spark):
    assert removal_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
