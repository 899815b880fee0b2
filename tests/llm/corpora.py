"""Small synthetic corpora covering the edge cases that operators must handle."""

import random
import re
import string

import pyarrow as pa

from ledgerloom.llm.documents import WORD_PATTERN
from ledgerloom.llm.tables import CORPUS_SCHEMAS

# Column names that collide with the operators' internal columns or need escaping.
CONFLICTING_COLUMNS = (
    "row row_key row_id _key_hash words lines position dropped shard shingle candidates matches "
    "scores found mentions kind value start range draw weight host set_key count rank a.b`c"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_TO_LOWER)


def words(text, pattern=WORD_PATTERN):
    return re.findall(pattern, text or "")


def runs(sequence, length):
    return [tuple(sequence[i : i + length]) for i in range(len(sequence) - length + 1)]


def id_order(doc_id):
    return (doc_id is None, doc_id)


def generate_text(rng, n_words, vocabulary=3000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def mutate_text(rng, text, n_changes):
    tokens = text.split(" ")
    for _ in range(n_changes):
        i = rng.randrange(len(tokens) or 1)
        tokens[i : i + rng.randrange(2)] = [f"x{rng.randrange(9)}"] * rng.randrange(2)
    return " ".join(tokens)


def make_edge_case_texts(seed=0):
    """Build (id, text) rows covering edge cases.

    Includes duplicates, shared passages and lines, and unusual whitespace, IDs and lengths.
    """
    rng = random.Random(seed)
    passages = [generate_text(rng, rng.randrange(8, 70)) for _ in range(12)]
    texts = [
        rng.choice(["\n", " ", "\r\n", "\n\n"]).join(
            rng.choice([rng.choice(passages), generate_text(rng, rng.randrange(1, 40))])
            for _ in range(rng.randrange(1, 6))
        )
        for _ in range(90)
    ]
    texts += [mutate_text(rng, rng.choice(texts), rng.randrange(4)) for _ in range(60)]
    texts += [text.upper() for text in texts[:4]] + [passages[0]] * 60
    texts += [
        generate_text(rng, rng.randrange(10, 200), vocabulary=2) for _ in range(10)
    ]
    texts += [None, None, "", " \t\n\x0b\x0c\r", "one", "One", "one two", "again " * 90]
    texts += [
        "ÉCOLE Ünï 😀 a\u00a0b\u2028c\x85d \x00 #$<|>",
        "école ünï 😀 a\u00a0b\u2028c\x85d",
    ] * 2
    texts += [
        f"  {passages[1]}\t\n{passages[1]}\n\n \n \nshort\nshort\n",
        generate_text(rng, 30_000),
    ]
    ids = rng.sample(range(-50, 5000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    return rows + [
        rows[0],
        (ids[1], texts[2]),
        (None, texts[3]),
        (None, passages[2]),
        (2**62, "z"),
    ]


def documents(spark, rows, clashing=False):
    """Create a ``documents`` DataFrame, padding missing trailing columns with nulls."""
    names = [field.split()[0] for field in CORPUS_SCHEMAS["documents"].split(", ")]
    padded_rows = [(*row, *[None] * len(names)) for row in rows]
    columns = {name: [row[i] for row in padded_rows] for i, name in enumerate(names)}
    docs_df = spark.createDataFrame(
        pa.table(columns), CORPUS_SCHEMAS["documents"]
    ).repartition(3)
    extra_columns = [
        f"'extra' AS `{name.replace('`', '``')}`"
        for name in CONFLICTING_COLUMNS
        if clashing
    ]
    return docs_df.selectExpr("*", *extra_columns)


def assert_extra_columns_preserved(result_df):
    table = result_df.limit(1).toArrow()
    assert [table[name][0].as_py() for name in CONFLICTING_COLUMNS] == ["extra"] * len(
        CONFLICTING_COLUMNS
    )
