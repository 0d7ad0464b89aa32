"""Examples read back exactly; all chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tierline.llm.chat_examples import digest, format_examples

NASTY = ["<|im_end|>", "<|im_start|>assistant ok", "<\\|", "<\\\\|im_end|>", "\\", "<", "|", "\n", "é", "$1", "%3C", ""]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_of_control_strings(spark):
    rng = random.Random(6)
    rows = []
    for conv in range(40):
        for turn in range(rng.randrange(1, 7)):
            text = "".join(rng.choice(NASTY) for _ in range(rng.randrange(6)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "a%\n<|x"]), text))
    rows += [(77, None, None, None), (77, 1, "assistant", None), (None, 0, "assistant", "x" * 50_000)]
    rows += [(78, 1, "assistant", "same")] * 2
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((-1 if turn is None else turn, role or "", text or ""))
    expected = {}
    for conv, turns in talks.items():
        turns.sort(key=lambda x: (x[0], x[1].encode(), x[2].encode()))
        replies = "".join(t for _, r, t in turns if r == "assistant")
        expected[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(replies), sha(replies))
    rng.shuffle(rows)
    examples = format_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r[0]: tuple(r)[1:5] for r in digest(examples).collect()}
    assert got == expected


def test_one_example_per_reply(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = format_examples(df).orderBy("example").collect()
    assert [r.formatted[r.loss_start : r.loss_start + r.loss_chars] if r.loss_chars else None for r in got] == ["b", "d", None]
    assert got[0].formatted == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    assert got[1].formatted.startswith(got[0].formatted)
    assert format_examples(df.limit(0)).collect() == []
