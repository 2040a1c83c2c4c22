"""Small corpora. All their texts are made up for the tests."""

import random

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  TWO\tthree",
    "  padded on both sides  ",
    "ÉCOLE école  no-break em \x1c\x85 é ﬁ \x00 null byte",
    "漢字のテキスト。空白なし" * 40,
    "emoji 😀👩‍👩‍👧 and 𝔘𝔫𝔦 \U000e0041 \U0001fae9",
    "<s> special </s> strings <|endoftext|> <unk> <0x41> don't I'll",
    "line\r\nbreaks;\r\n\n\n    indented\n",
    "a" * 3000,
]


def generate_text(num_words, seed):
    """Generate text from random synthetic words, so that repeated n-grams are rare."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo ze ba de fi gu ho ja".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def replace_random_words(text, count, seed):
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), count):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark, texts, **extra_columns):
    """Build a documents DataFrame from texts (numbered from 0) or (doc_id, text) pairs.

    Each entry in ``extra_columns`` adds a constant string column.
    """
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    records = [(*pair, *extra_columns.values()) for pair in pairs]
    extra_types = dict.fromkeys(extra_columns, "string")
    return frame(
        spark, records, doc_id="bigint", text="string", **extra_types
    ).coalesce(2)


def collect_by_key(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
