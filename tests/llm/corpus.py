"""Small test corpora with synthetic text generated from random syllables."""

import random

import pyarrow as pa
from pyspark.sql.functions import col, lit, when

SYLLABLES = (
    "an ber co dé en fu gar hi is jo ka lün mo ne or pa qui ro st ti ul vé wo".split()
)

# Names that collide with the operators' own columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row key slot bucket page pages link kept keep_id group group_key id_hash text_hash".split(),
    *"text_bytes fingerprint root spans runs start end length ids size kind score toxic".split(),
    *"count parts offset sequence_id n_words hashed_key join_salt repeat_number".split(),
    "with.dot",
    "with space",
)


def generate_text(seed, words=80):
    """Generate random text that shares no long substring with text from other seeds."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ". ", ".\n"]) for word in random_words
    ).strip()


def make_documents(spark, texts, ids=None, **columns):
    """Create a documents DataFrame with three partitions. IDs start at 0 unless provided."""
    table = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(columns.get("lang", ["en"] * len(texts)), pa.string()),
        "source": pa.array(columns.get("source", ["web"] * len(texts)), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(table)).repartition(3)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, "ÉCOLE Two"),
    (6, "雾 🙂 a b c\x1cd\x00e\x85f"),
    (7, generate_text("repeated")),
    (7, generate_text("repeated")),
    (8, generate_text("first with this id")),
    (8, generate_text("second with this id")),
    (None, generate_text("without an id")),
    (None, None),
    (-9, generate_text("long", words=30_000)),
]


def make_edge_case_documents(spark):
    """Create documents that cover common edge cases.

    Includes nulls in every column, empty and long texts, duplicate IDs and rows, and
    conflicting column names.
    """
    ids, texts = zip(*EDGE_CASE_ROWS)
    nullable_values = [None if doc_id in (None, 8) else "x" for doc_id in ids]
    docs = make_documents(
        spark, texts, ids, lang=nullable_values, source=nullable_values
    )
    conflicting_cols = (
        when(col("doc_id") > 3, lit(name)).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
    )
    return docs.select("*", *conflicting_cols)


def to_sorted_tuples(rows):
    """Convert rows to a list of tuples, sorted in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)
