"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_NAMES = (
    "id version row n size tokens set_id line lines removed words start end kind shard slot pool ids content kept "
    "failure_bits n_words score found zone owner item similarity spans a.b"
).split()


def make_prose(rng, n_words, vocab_size=400):
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def make_clean_prose(seed, n_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"e{rng.randrange(9)}"][
            : rng.randint(0, 1)
        ]
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering null, empty, short, long and duplicate texts with null, duplicate and negative IDs."""
    duplicate_text = make_clean_prose(1)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "one"),
        (904, "ONE"),
        (905, "two  words"),
        (906, "Two\nwords "),
        (907, "É é \U0001f600 \x00 a\x1cb"),
        (908, duplicate_text),
        (908, duplicate_text),
        (908, make_clean_prose(2)),
        (None, duplicate_text),
        (None, make_clean_prose(3)),
        (None, None),
        (-5, make_clean_prose(4)),
        (909, make_clean_prose(5, 30_000)),
    ]


def documents(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame with an extra column for each name in ``CLASHING_NAMES``."""
    df = make_df(spark, schema, rows).repartition(3)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_NAMES))


def distinct_in_document_order(spark, rows):
    """Return the distinct rows sorted by ``doc_id`` (nulls last), breaking ties by row hash."""
    df = make_df(spark, DOCUMENT_SCHEMA, rows).selectExpr(
        "doc_id IS NULL", "doc_id", "xxhash64(doc_id, text)", "text"
    )
    return [
        (row[1], row[3]) for row in sorted(set(df.collect()), key=lambda row: row[:3])
    ]


def read_sample_rows(data_dir, table="documents", columns=("doc_id", "text")):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sort_nulls_last(rows):
    """Sort rows with nulls last, matching ``collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
