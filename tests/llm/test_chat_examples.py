"""Chat examples against a plain-Python version and an exact round trip, on conversations made up for the test."""

import hashlib
import random

from pyspark.sql import functions as F

from quayside.llm.chat_examples import CONTROL, example_digests, escape, read_turns, reply_examples, reply_text, unescape

SCHEMA = "conv_id long, turn long, role string, text string"


def made_up(seed=3):
    rng = random.Random(seed)
    bits = [*CONTROL, "\\", "<", "[", "<\\", "\n", "ok ", "é😀", "%0A", "|im_end|>", "/s>", "$1", "assistant", "%"]
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["system", "user", "assistant", "assistant", "odd\nro%0Ale" + rng.choice(bits), None])
            rows.append((conv, turn, role, rng.choice([None, "", "".join(rng.choices(bits, k=rng.randint(1, 30)))])))
    rng.shuffle(rows)
    return rows


def brute(rows):
    out, sha = {}, lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])]
        learned = "".join(t for r, t in turns if r == "assistant")
        out[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
    return out


def test_digests_equal_those_of_the_source(spark):
    rows = made_up()
    got = {r[0]: tuple(r)[1:5] for r in example_digests(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert got == brute(rows)


def test_each_reply_has_its_whole_context(spark):
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", "a"), (1, 2, "assistant", "b"), (1, 3, "user", "c"), (1, 4, "assistant", "d"),
            (1, 5, "user", "thanks"), (2, 0, "user", "alone")]
    examples = reply_examples(spark.createDataFrame(rows, SCHEMA)).withColumn("turns", read_turns(F.col("text"))).withColumn(
        "learned", reply_text(F.col("text"), F.col("reply_start"), F.col("reply_chars"))).orderBy("conv_id", "n_turns").collect()
    assert [(r["conv_id"], [t["text"] for t in r["turns"]], r["learned"], r["whole"]) for r in examples] == [
        (1, ["be brief", "a", "b"], "b", False), (1, ["be brief", "a", "b", "c", "d"], "d", False),
        (1, ["be brief", "a", "b", "c", "d", "thanks"], "", True), (2, ["alone"], "", True)]
    assert examples[0]["text"] == ("<|im_start|>system\nbe brief<|im_end|>\n<|im_start|>user\na<|im_end|>\n"
                                   "<|im_start|>assistant\nb<|im_end|>\n")


def test_escaped_texts_hold_no_control_string(spark):
    texts = [r[3] or "" for r in made_up(4)]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e")).select(
        "t", "e", unescape(F.col("e")).alias("back")).collect()
    assert all(r["back"] == r["t"] and not any(c in r["e"] for c in CONTROL) for r in got)


def test_odd_rows(spark):
    long = "word <s> " * 200_000
    rows = [(None, 0, "assistant", "x", 1), (None, 1, "assistant", "y", 2), (7, None, "assistant", "late?", 3), (7, 0, "user", "q", 4),
            (7, 0, "user", "q", 5), (8, 0, "assistant", long, 6)]
    frame = spark.createDataFrame(rows, SCHEMA + ", rows int")
    got = sorted(((r["conv_id"] or 0, r["n_turns"], r["loss_chars"]) for r in example_digests(frame).collect()))
    assert got == [(0, 1, 1), (0, 1, 1), (7, 3, 5), (8, 1, len(long))]
    assert example_digests(spark.createDataFrame([], SCHEMA)).count() == 0
