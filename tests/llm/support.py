"""Small synthetic corpora and helpers for the text operator tests."""

import random
import re

from pyspark.sql import functions as F

from starloom.session import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\x0b\x0c",
    "x",
    "\x00",
    "Ünï cödé ΣΑΣ 漢字 🙂 é",
    "12 !? 34",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block component_id contaminated document dropped ends first found group ids item_ids kept key lettered lines "
    "log_weight n_lines positions prefix rank score shard starts wanted"
).split()


def make_documents(spark, texts, partitions=3):
    """Texts numbered from 0, a row without an id, and columns that no operator should trip over."""
    df = create_local_dataframe(
        spark,
        [*enumerate(texts), (None, "a row without an id")],
        "doc_id long, text string",
    )
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other"))
    ).repartition(partitions)


def make_empty_documents(spark):
    return create_local_dataframe(spark, [], "doc_id long, text string, lang string")


def with_duplicate_row(docs, doc_id):
    """Return the documents with the row for ``doc_id`` duplicated."""
    return docs.union(docs.filter(F.col("doc_id") == doc_id))


def random_words(
    seed,
    count,
    syllables=("ka", "lo", "mi", "ren", "su", "tha", "vo", "wen", "ix", "ul"),
):
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed, count, **options):
    return " ".join(random_words(seed, count, **options))


def lowered_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").encode().lower().decode())


def by_id(df):
    """Collect rows into a dict keyed by ``doc_id``, asserting that rows with the same id are equal."""
    rows_by_id = {}
    for row in df.collect():
        assert rows_by_id.setdefault(row.doc_id, row) == row
    return rows_by_id
