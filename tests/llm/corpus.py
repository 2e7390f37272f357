"""Helpers for building small test corpora. All text, including any insults, is synthetic."""

import random
import re
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

_SYLLABLES = "ba ce di fo gu ha ké li mo nu pa re si to vu ña".split()
_WORDS = [
    "".join(parts) for count in (1, 2, 3) for parts in product(_SYLLABLES, repeat=count)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(_WORDS) + 1)))

# Temporary column names used by the operators, plus one name that needs quoting.
_INTERNAL_COLUMN_NAMES = (
    "_key _piece _source _plan _document _dropped _lines _fields _outcome _statistics _found "
    "_place _lane key draw document digest count label"
).split() + ["a.b c"]


def prose(seed, words):
    """Generate text of ``words`` random words sampled from a Zipf distribution."""
    return " ".join(
        random.Random(seed).choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=words)
    )


def replace_random_words(text, num_replacements, seed):
    """Return ``text`` with ``num_replacements`` of its words replaced by rare ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = rng.choice(_WORDS)
    return " ".join(words)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return text.encode().lower().decode()


def make_edge_case_rows(first_id=9000):
    """Return rows covering nulls in each column, empty, blank and very long texts, and duplicates."""
    texts = [
        None,
        "",
        " \t\x0b\r\n\n",
        "É\xa0é \x00 😀",
        "x" * 30_000,
        prose("long", 60_000),
    ]
    rows = [(first_id + offset, text, "odd") for offset, text in enumerate(texts)]
    duplicate_row = (first_id + 10, prose("repeated", 60), None)
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, prose("no id", 60), "odd"),
        (None, None, None),
    ]


def make_docs_df(spark, rows):
    """Create a corpus DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def make_labels_df(spark, label_col, pairs):
    schema = pa.schema({"doc_id": pa.int64(), label_col: pa.int32()})
    records = [dict(zip(schema.names, pair)) for pair in pairs]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_colliding_columns(df, *output_cols):
    return df.withColumns(
        dict.fromkeys([*_INTERNAL_COLUMN_NAMES, *output_cols], F.lit("mine"))
    )


def assert_input_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in _INTERNAL_COLUMN_NAMES
    )
