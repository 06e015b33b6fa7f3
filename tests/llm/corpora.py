"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

FUNCTION_WORDS = "the of and to in is that with".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, words_per_line=None):
    """Generate random text with about 25% function words and `words_per_line` words per line."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices("abcdeéfghilmnoprstu", k=rng.randint(3, 9)))
        )
        for _ in range(n_words)
    ]
    step = words_per_line or n_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def make_edge_case_rows():
    """Return rows with nulls, empty and long texts, unusual whitespace, and duplicate texts, rows and ids."""
    shared_text = generate_text("shared", 70, 35)
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\r\n\x0b\x0c\n"),
        (1003, "one"),
        (
            1004,
            "  Two\u00a0joined\x1cwords \u2003 É 😀\r\n\r\nTwo\u00a0joined\x1cwords\n",
        ),
        (1005, generate_text("long", 30_000, 15_000)),
        (1006, "echo " * 400),
        (1007, shared_text),
        (1007, shared_text),
        (1008, shared_text),
        (1009, generate_text("first of an id", 60)),
        (1009, generate_text("second of an id", 60)),
        (None, shared_text),
        (None, generate_text("without an id", 60)),
        (None, None),
        (-5, "x" * 50_000),
    ]


def create_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame with extra columns whose names collide with the operators' own."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    colliding_names = "doc_order doc_hash row kept score source salt n_words spans fingerprint held_out"
    columns |= {
        name: pa.array([name] * len(ids), pa.string())
        for name in colliding_names.split()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def read_stored_rows(input_dir, table="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(f"{input_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def rank(doc_id):
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id


def assert_rows(df, columns, expected):
    assert Counter(map(tuple, df.select(*columns).collect())) == Counter(expected)
