"""Small synthetic test corpora generated from random syllables."""

import random
import re
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": ["th", "er", "an", "ing", "on", "st", "ed", "ly", "ha", "wh", "re", "nd"],
    "south": [
        "ción",
        "os",
        "ue",
        "ña",
        "ll",
        "ez",
        "ado",
        "que",
        "mi",
        "ja",
        "co",
        "ga",
    ],
    "east": [
        "sch",
        "ung",
        "keit",
        "ge",
        "pf",
        "ü",
        "ach",
        "zu",
        "ver",
        "tz",
        "ei",
        "ö",
    ],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score predicted rejected lang_pred version size source_size target taken row start kept keep_id label "
    "component_id n_shingles n_tokens word present seed position tokens copies chosen file document _key _shard"
).split()


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "north"
    source: str | None = "web"


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    """Generate random text with sentences of about eight words."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choices(["", ".", ","], [14, 2, 1])[0] for word in words)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.getrandbits(32)}"
    return " ".join(words)


def edge_case_documents(long_text_words: int = 30_000) -> list[Document]:
    """Return documents with nulls in each column, empty and very long texts, ties and duplicate rows.

    Ids start at 9000, apart from the null and int64 boundary cases.
    """
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 60)
    long_text = generate_text(rng, long_text_words)
    return [
        Document(9000, None),
        Document(9001, ""),
        Document(9002, " \t\n\x0b\x0c\r "),
        Document(9003, "12 + 34 = 46", None, None),
        Document(9004, "Ünï ÉTÉ İx 😀 a b c d\x00e <|endoftext|> J̌ ΟΔΟΣ", source=""),
        Document(9005, long_text, source=None),
        Document(9006, long_text + " end", source="😀"),
        Document(9007, duplicate_text),
        Document(9007, duplicate_text),
        Document(9008, "one two"),
        Document(9009, "ONE \n two", source="￿"),
        Document(9010, generate_text(rng, 40)),
        Document(9010, generate_text(rng, 45)),
        Document(-(2**63), "One two"),
        Document(2**63 - 1, duplicate_text.upper(), lang=None),
        Document(None, generate_text(rng, 50)),
    ]


def frame(spark: SparkSession, documents: list[Document]) -> DataFrame:
    """Create a DataFrame of documents coalesced to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(
        documents, "doc_id long, text string, lang string, source string"
    ).coalesce(3)
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "1 AS `odd.name`",
    ).checkpoint()


def filter_valid_documents(documents: list[Document]) -> list[Document]:
    """Drop documents with a null id and replace null texts with empty strings."""
    return [
        document._replace(text=document.text or "")
        for document in documents
        if document.doc_id is not None
    ]


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text)


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))
