import hashlib

from tributo.llm.chat_format import chat_examples, digest_examples

SCHEMA = "conv_id long, turn long, role string, text string, example string"
# Made-up turns for the test; some hold control strings of chat templates.
ROWS = [
    (1, 0, "system", "Be <s>brief</s>."), (1, 1, "user", "a<\\/s>b <\\\\/s> [\\INST] <|im_end|>"), (1, 2, "assistant", "É [/INST]\n</s>"),
    (1, 3, "user", "and"), (1, 4, "assistant", ""), (1, 5, "user", "bye $1 \\"),
    (2, 0, "user", None), (3, 1, "assistant", "two"), (3, 0, "assistant", "one\n"), (4, None, None, "x"), (4, 0, "a b\n<s>", "y"), (5, 0, "assistant", "long " * 50_000),
]


def test_everything_is_read_back_and_each_reply_is_trained_once(spark):
    df = spark.createDataFrame([(*r, None) for r in ROWS], SCHEMA)
    got = {r["conv_id"]: r for r in digest_examples(chat_examples(df)).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for conv in {r[0] for r in ROWS}:
        turns = sorted((r for r in ROWS if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        loss = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns))
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), sha(loss))


def test_examples_end_with_their_reply(spark):
    df = spark.createDataFrame([(*r, None) for r in ROWS if r[0] == 3], SCHEMA)
    rows = chat_examples(df).orderBy("example").collect()
    assert [r["text"] for r in rows] == ["<s>assistant\none\n</s>", "<s>assistant\none\n</s><s>assistant\ntwo</s>"]
    assert [r["text"][r["train_from"] - 1 :][: r["train_chars"]] for r in rows] == ["one\n", "two"]
    assert chat_examples(df.limit(0)).count() == 0
