"""Fingerprints and near groups against brute force on made-up documents."""

import random
import re

import xxhash

from quayside.llm.simhash import near_groups, near_links


def brute_print(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """Smallest id reachable, from {id: fingerprint}."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "two Words", "ÄB äb ÄB äb"]
    for _ in range(12):
        words = [f"w{rng.randint(0, 300)}" for _ in range(rng.randint(3, 400))]
        texts.append(" ".join(words))
        for _ in range(4):
            edited = list(words)
            edited[rng.randrange(len(edited))] = "Edited"
            texts.append("\t".join(edited))
    texts += [texts[8]] * 5
    docs = list(enumerate(texts, 10))
    rng.shuffle(docs)
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, component_id int")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_groups(frame).collect()}
    prints = {d: brute_print(t, 3) for d, t in docs}
    group = components(prints, 3)
    assert got == {d: (f"{prints[d]:016x}", group[d]) for d in prints}
    assert len(set(group.values())) < len({*prints.values()})


def test_links_connect_every_close_pair(spark):
    rng = random.Random(5)
    for distance in (1, 3, 6):
        prints = set()
        for _ in range(60):
            bits = rng.getrandbits(64)
            for _ in range(6):
                prints.add(bits)
                for b in rng.sample(range(64), rng.randint(1, distance + 1)):
                    bits ^= 1 << b
        signed = {p - (p >> 63 << 64): p for p in prints}
        links = near_links(spark.createDataFrame([(s,) for s in signed], "bits long"), distance).collect()
        assert all((signed[r["a"]] ^ signed[r["b"]]).bit_count() <= distance for r in links)
        parent = {s: s for s in signed}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for r in links:
            parent[find(r["a"])] = find(r["b"])
        wanted = components({s: signed[s] for s in signed}, distance)
        roots = {}
        for s in signed:
            roots.setdefault(find(s), set()).add(wanted[s])
        assert all(len(v) == 1 for v in roots.values()) and len(roots) == len(set(wanted.values()))


def test_null_ids_and_empty_table(spark):
    rows = [(None, "a b c d"), (None, None), (4, "a b c d"), (4, "a b c d")]
    got = near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert near_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
