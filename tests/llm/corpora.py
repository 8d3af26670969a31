"""Small test corpora of (doc_id, text) pairs. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "rank",
    "owner",
    "row",
    "spans",
    "key",
    "digest",
    "text_id",
    "a.b",
    "back`tick",
)


def generate_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_documents():
    """Return nulls, blanks, ties, duplicate rows and IDs, unusual characters and very long texts."""
    shared_passage = generate_text("shared", 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, ""),
        (5, "one"),
        (6, "ONE"),
        (7, f"{generate_text(7, 30)} {shared_passage}"),
        (7, f"{generate_text(7, 30)} {shared_passage}"),
        (8, f"{shared_passage}\n\n{generate_text(8, 30)}\n"),
        (9, generate_text(9, 80)),
        (9, f"{generate_text(9, 80)} and more"),
        (None, generate_text(9, 80)),
        (None, generate_text(10, 60)),
        (None, None),
        (
            -3,
            "Straße İstanbul ΟΔΟΣ e\u0301 𠮷野家 😀\u00a0no\u2003break\x1c\x00\x85 it's 12½ "
            * 12,
        ),
        (11, "a" * 30_000),
        (12, "tick tock " * 3000),
        (13, "so  tick\ttock " + "tick tock " * 40),
        (2**40, f"{generate_text(14, 120_000)} {shared_passage.replace(' ', '  ')}"),
    ]


def make_overlapping_documents(seed, n_documents, vocab_size):
    """Generate documents over a limited vocabulary that copy passages from earlier documents."""
    rng, texts = random.Random(seed), []
    for i in range(n_documents):
        words = generate_text(f"{seed}-{i}", rng.randrange(40), vocab_size).split()
        for source_words in rng.sample(texts, min(len(texts), rng.randrange(3))):
            start = rng.randrange(len(source_words) + 1)
            insert_pos = rng.randrange(len(words) + 1)
            words[insert_pos:insert_pos] = source_words[
                start : start + rng.randrange(40)
            ]
        texts.append(words)
    doc_ids = rng.sample(range(10 * n_documents), n_documents)
    return [
        (doc_id, " ".join(words)) for doc_id, words in zip(doc_ids, texts, strict=True)
    ]


def make_documents_df(spark, pairs, lang="en", clashing=()):
    """Build a documents DataFrame. Each name in `clashing` adds a column with that name as its value."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array([text for _, text in pairs], pa.string()),
            "lang": pa.array([lang] * len(pairs), pa.string()),
        }
    )
    docs_df = spark.createDataFrame(table).repartition(3)
    return docs_df.select("*", *(F.lit(name).alias(name) for name in clashing))


def to_id_text_pairs(documents):
    return [(row["doc_id"], row["text"]) for row in documents]


def id_order(doc_id):
    """Return a sort key that orders null IDs last."""
    return float("inf") if doc_id is None else doc_id


def split_words(text):
    return (text or "").encode().split()
