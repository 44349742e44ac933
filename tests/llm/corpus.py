"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally or return.
CLASHING_NAMES = (
    "node",
    "row_hash",
    "digest",
    "host",
    "line",
    "page",
    "size",
    "shard",
    "block",
    "body",
    "hash",
    "count",
    "kept",
    "tokens",
    "rank",
    "start",
    "carried",
    "n_tokens",
    "n_dropped_lines",
    "first",
    "a",
    "weight",
    "copy",
)

_FUNCTION_WORDS = [
    "the",
    "of",
    "and",
    "to",
    "in",
    "a",
    "is",
    "that",
    "for",
    "it",
    "as",
    "was",
    "with",
    "be",
    "by",
]
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "or",
    "pli",
    "dun",
    "es",
    "qua",
    "zi",
    "bö",
    "nat",
]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate random sentences from function words and synthetic words."""
    words, is_sentence_start = [], True
    for _ in range(num_words):
        is_function_word = rng.random() < 0.35
        word = (
            rng.choice(_FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        punctuation = rng.choices(["", ",", ".", ".\n"], [85, 6, 6, 3])[0]
        words.append((word.capitalize() if is_sentence_start else word) + punctuation)
        is_sentence_start = "." in punctuation
    return " ".join(words).replace("\n ", "\n")


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"new{rng.randrange(10**6)}"], [words[index], "too"]]
        )
    return " ".join(words)


def generate_edge_case_rows(rng: random.Random) -> list[tuple]:
    """Generate ``(doc_id, text)`` rows with nulls, empty and very long texts, duplicate ids and duplicate rows."""
    duplicate_text = generate_prose(rng, 60)
    null_id_text = generate_prose(rng, 40)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "nul\0byte \0\0 日本語 🙂\r\nno break",
        "z" * 70_000,
        generate_prose(rng, 30_000),
    ]
    duplicates = [
        (920, duplicate_text),
        (920, duplicate_text),
        (921, generate_prose(rng, 30)),
        (921, generate_prose(rng, 30)),
        (-5, duplicate_text),
    ]
    return [
        *enumerate(texts, 900),
        *duplicates,
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
        (922, ""),
    ]


def documents(spark, rows, partitions: int = 3):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus columns with clashing names."""
    padded_rows = [
        (*row, *(None, None)[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    df = spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(partitions)
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in CLASHING_NAMES])


def split_words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def collect_multiset(df, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def has_python_udf(df) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().optimizedPlan().toString()
        )
    )
