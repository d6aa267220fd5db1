"""Line removal and chat formatting, against plain Python and exact round trips."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from carrel.llm.chat_format import digest_conversations, format_conversations, parse
from carrel.llm.line_dedup import drop_repeated_lines


def _key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def test_lines_stay_in_the_largest_document(spark):
    rng = random.Random(2)
    pool = [f"Line number {i} " + "É" * 10 + "x" * rng.choice([5, 12, 13, 14, 40]) for i in range(30)]
    texts = ["\n".join(rng.choice(["", "  ", "\t"]) + rng.choice([str.upper, str])(rng.choice(pool)) + rng.choice(["", " "])
                       for _ in range(rng.choice([0, 1, 5, 150]))) for _ in range(60)]
    texts = [t.replace("é", "É") for t in texts] + [None, "", "\n", pool[0] + "\r"]
    rows = list(enumerate(texts))
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(_key(line), set()).add(doc)
    rng.shuffle(rows)
    df = spark.createDataFrame([(d, t, "k", 1) for d, t in rows], "doc_id bigint, text string, row_key string, key int")
    result = drop_repeated_lines(df)
    assert result.selectExpr("row.*").columns == df.columns
    got = {r.row.doc_id: r for r in result.collect()}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < 40 or len(holders[_key(x)]) < 5 or max(holders[_key(x)]) == doc]
        assert (got[doc].row.text, got[doc].n_lines, got[doc].n_dropped) == (
            "\n".join(kept), len(lines), len(lines) - len(kept))


def test_lines_of_repeated_and_missing_ids(spark):
    line = "a line of more than forty characters in all texts"
    rows = [(1, line), (1, line), (2, line), (3, line), (4, line), (None, line), (5, line), (5, line + "\nb")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r.row.doc_id), r.row.text) for r in got) == sorted(
        [("1", ""), ("1", ""), ("2", ""), ("3", ""), ("4", ""), ("None", ""), ("5", line), ("5", line + "\nb")])
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


# Conversations made up for the test, with control strings inside texts.
CHATS = {
    1: [("user", "hello"), ("assistant", "hi\nthere")],
    2: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
    3: [("user", r"<\s> <\\/s> [\INST] [/\INST]"), ("assistant", "[/INST"), ("assistant", "</s"), ("tool", "<")],
    4: [("", ""), ("assistant", ""), ("</s>", "x[/INST]y")],
    5: [("assistant", r"only <\/s> here, É 😀"), ("system", "\\")],
}


def test_chats_are_read_back_exactly(spark):
    rng = random.Random(1)
    alphabet = ["<", "s>", "/s>", "[", "INST]", "/INST]", "\\", "a", "</s>", "[/INST]", "<s>"]
    chats = CHATS | {i: [(rng.choice(["user", "assistant"]), "".join(rng.choices(alphabet, k=rng.randint(0, 9))))
                         for _ in range(rng.randint(1, 6))] for i in range(10, 300)}
    rows = [(c, n, role or None, text or None, "x") for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, turns string")
    formatted = format_conversations(df)
    got = {r.conv_id: r for r in formatted.withColumn("turns", parse(F.col("formatted"))).collect()}
    assert all(r.exact for r in got.values())
    digests = {r.conv_id: r for r in digest_conversations(formatted).collect()}
    for conv, turns in chats.items():
        assert [tuple(t) for t in got[conv].turns] == turns
        loss = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert digests[conv][1:] == (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                                     hashlib.sha256(loss.encode()).hexdigest(), len(got[conv].formatted))
    assert got[1].formatted == "<s>[INST]user[/INST]hello</s><s>[INST]assistant[/INST]hi\nthere</s>"
    assert format_conversations(df.limit(0)).collect() == []
