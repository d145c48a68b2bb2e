"""A small test corpus covering edge cases. All text is synthetic."""

from __future__ import annotations

import random
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "carried",
        "key",
        "size",
        "shard",
        "row",
        "start",
        "leader",
        "fingerprint",
        "doc",
        "cut",
    ),
    *(
        "removed",
        "queue",
        "leg",
        "ticket",
        "target",
        "position",
        "score",
        "_salt",
        "a.b",
    ),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n ",
    "one",
    "Two  Words",
    " leading and trailing ",
    "it's I'll 'd  3.14\r\n\n  x\x0b\x0cy \x1c z\x00 end\n",
    "ÀÉÎ ñ no break   wide　 space   line\u0085 next ▁ mark ﻿ b",
    "日本語のテキスト 🙂🙂 é ٣٤ Ⅷ",
    "before <|endoftext|> after<|endoftext|><s> </s> <unk>",
    "a" * 3000 + " " * 300 + "=-" * 700,
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ta", "ne", "ro", "mi", "sul", "é", "ka", "vo", "Li", "pe", "du", "an"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [". ", "\n"]) for word in words
    ).rstrip()


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"edit{n}" if n in positions else word
        for n, word in enumerate(split_words(text))
    )


def make_edge_case_corpus() -> list[Doc]:
    shared_passage = generate_text(1, 60)
    base_text = generate_text(2, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, 5 * seed) for seed in range(3, 30)],
        *[
            f"{generate_text(seed, seed % 37)} {shared_passage}\n{generate_text(-seed, 25)}"
            for seed in range(30, 42)
        ],
        *[generate_text(42, 80)] * 25,
        *[replace_words(base_text, 70 * n) for n in range(12)],
        " ".join(split_words(shared_passage)[:19]),
        " ".join(split_words(shared_passage)[5:25]),
        "la " * 200,
        f"{generate_text(43, 30)} " * 3,
        generate_text(44, 40_000),
    ]
    random.Random(0).shuffle(texts)
    sources = ["web", "web", "web", "Books", "books", "Ｚ", "🙂", None]
    docs = [
        Doc(7 * n - 20, text, "en", sources[n % 8], len(text or ""))
        for n, text in enumerate(texts)
    ]
    duplicate_doc = Doc(2**40, generate_text(45, 50))
    return [
        *docs,
        *[
            duplicate_doc,
            duplicate_doc,
            duplicate_doc._replace(text=generate_text(46, 30)),
        ],
        *[
            Doc(None, shared_passage),
            Doc(None, None, None, None),
            Doc(5000, "", source="silent"),
        ],
    ]


def table(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    return make_df(spark, SCHEMA, docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def in_order(rows) -> list[tuple]:
    """Return ``rows`` as tuples, sorted in the same order as ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_no_python_udfs(df: DataFrame, capsys) -> None:
    df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
