"""Small test corpora. All texts, toxic words and messages in these tests are synthetic."""

import random

from staycast.runtime import create_local_df

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "ve",
    "dor",
    "qui",
    "nal",
    "pe",
    "stro",
)
TOXIC_WORDS = ("blorg", "snarfle", "grubnik", "zounderkite")
# Output and intermediate column names that could collide with input columns.
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "found",
    "label",
    "row",
    "kept",
    "ids",
    "length",
    "rank",
    "count",
    "lines",
    "node",
)


def generate_text(rng, n_words, syllables=SYLLABLES):
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def insert_toxic_words(rng, text):
    words = text.split(" ")
    for _ in range(2 + len(words) // 40):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def make_low_quality_text(rng, text):
    words = text.split()
    return rng.choice(
        [
            " | ".join(words),
            "### ".join(words),
            " ".join(f"{word} " * 6 for word in words[:12]),
        ]
    )


def make_documents_df(spark, texts):
    """Build a documents DataFrame from `(doc_id, text)` pairs or from plain texts, which are numbered from 0."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    rows = ({"doc_id": doc_id, "text": text} for doc_id, text in pairs)
    return create_local_df(spark, rows, "doc_id bigint, text string")


def make_labels_df(spark, labels):
    rows = ({"doc_id": doc_id, "label": label} for doc_id, label in labels)
    return create_local_df(spark, rows, "doc_id bigint, label int")


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'other' AS {name}" for name in CONFLICTING_COLUMNS))


LONG_TEXT = generate_text(random.Random(0), 180_000)
PLAIN_TEXT = generate_text(random.Random(1), 80)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, PLAIN_TEXT),
    (4, PLAIN_TEXT),
    (None, PLAIN_TEXT),
    (-(2**63), "1984 … ☃ \x00"),
    (2**63 - 1, LONG_TEXT),
]


def make_edge_case_documents(spark):
    """Build documents with nulls, blanks, a text longer than a block, duplicates, extreme IDs and conflicting columns."""
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


def check_and_index_by_id(result_df):
    """Assert one result per `make_edge_case_documents` row and equal results for duplicates; return the rows by ID."""
    rows = result_df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert sorted((row.doc_id for row in rows), key=str) == sorted(
        (doc_id for doc_id, _ in EDGE_CASE_ROWS), key=str
    )
    assert all(row == rows_by_id[row.doc_id] for row in rows)
    return rows_by_id
