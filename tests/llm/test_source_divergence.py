"""Source divergence against plain Python over documents made up for the test."""

import random
import re
from collections import Counter, defaultdict

from quayside.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string"


def brute(rows, min_docs, top):
    docs = [(lang or "", source or "", [t.translate({c: c + 32 for c in range(65, 91)}) for t in
                                        re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]) for _, text, lang, source in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        mine = [d for d in docs if d[0] == lang]
        found = Counter(t for d in mine for t in set(d[2]))
        kept = [t for t in found if found[t] >= min_docs]
        counts = defaultdict(Counter)
        for _, source, terms in mine:
            counts[source].update(t for t in terms if t in set(kept))
        whole = sum(counts.values(), Counter())

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in counts.items()}, shares(whole)
        for s in p:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in p if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                out |= {(lang, s, part, i.decode(), -v, k) for k, (v, i) in enumerate(sorted(items)[:limit], 1)}
    return out


def made_up(seed=1):
    rng = random.Random(seed)
    words = ["the", "The", "éa", "Éa", "naïve", "x_y", "a1b", "don't", "漢字", "😀z", "İx", "end"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = []
    for d in range(260):
        lang = rng.choice(["en", "en", "fr", "a b", None, ""])
        source = rng.choice(["s1", "s2", "s2", "s3", "é", "", None])
        favourite = words[len(f"{lang}{source}") % 7 :][:9]
        text = " ".join(rng.choices(words + 2 * favourite, k=rng.randint(0, 40)))
        rows.append((d, rng.choice([text, text, text, None if d % 9 == 0 else text]), lang, source))
    return rows + [(1, "lone words only here", "rare", "s1"), (2, None, "rare", "s2"), (3, "\x00", "rare", "s1"), (4, "", "odd", "s1")]


def test_equals_brute_force(spark):
    rows = made_up()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(6)
    for min_docs, top in ((8, 5), (30, 50)):
        got = source_divergence(frame, min_docs, top).collect()
        assert len(got) == len({tuple(r) for r in got})
        assert {tuple(r) for r in got} == brute(rows, min_docs, top)


def test_no_term_or_row_at_all(spark):
    rows = [(1, "few words", "en", "a", 1), (1, "few words", "en", "a", 1), (2, "some " * 100_000, "en", "b", 2)]
    got = source_divergence(spark.createDataFrame(rows, SCHEMA + ", index int")).collect()
    assert sorted(tuple(r) for r in got) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
