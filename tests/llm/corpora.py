"""Synthetic text generators and edge-case document DataFrames for corpus tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = "ba ken tor mi sa lun de vo ri pel an qui zé mo ta".split()
FUNCTION_WORDS = "the of and to in is that for it with".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Two words",
    "ÉCOLE école \u00a0 no-break\u2003space \u0085 next",
    "🚂🚂 train 🚂 \x00 nul 火车 の 駅",
    "tabs\tand\r\nline ends \n\n  it's  'quoted'   \n",
    "before <|endoftext|> after\n <|endoftext|>",
    "x" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row kept node blob part spans findings length n_words score target block shard".split()


def prose(seed, length=120):
    """Generate sentences of synthetic words, about a quarter of which are function words."""
    rng, words = random.Random(seed), []
    for position in range(1, length + 1):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.27 else synthetic_word
        words.append(
            word
            + (".\n" if position % 44 == 0 else ". " if position % 11 == 0 else " ")
        )
    return "".join(words).rstrip(" .\n") + "."


def junk(seed):
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed).split()
    return [
        " ".join(f"{word}###" for word in words),
        " | ".join(word for word in words if word not in FUNCTION_WORDS),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(words[:1] * 90),
    ][seed % 4]


def documents(spark, texts, doc_ids=None):
    """Build a DataFrame of up to two partitions, with extra columns to test name collisions."""
    table = pa.table(
        {
            "doc_id": pa.array(
                range(len(texts)) if doc_ids is None else doc_ids, pa.int64()
            ),
            "text": pa.array(texts, pa.string()),
            "n_chars": pa.array(
                [text and len(text) or None for text in texts], pa.int64()
            ),
        }
    )
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS} | {
        "lang": F.lit(None).cast("string")
    }
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


def make_invalid_id_df(spark, text):
    """Build documents with a null ID, three identical rows, and an ID with conflicting texts.

    For the conflicting ID, deduplication should keep ``text`` rather than null.
    """
    return documents(spark, [text, text, text, text, text, None], [None, 1, 1, 1, 2, 2])


def index_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
