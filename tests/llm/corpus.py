"""Small test corpora. All prose, junk and toxic text is synthetic."""

import random
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ko mi tur len sa vo pri del on gé ñu zä".split()
_FUNCTION_WORDS = "the of and to a in is it".split()
INSULTS = ["grobble", "snarfling", "wuzzock"]

# Column names that collide with the operators' intermediate or output columns.
CLASHING_COLUMNS = """row score kept label hash content claim id_key identity fingerprint shard count draw start length
    token_ids found sums key word rank parsed lines _rank held_out predicted n_tokens""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(5, 16))
        words = [
            (
                rng.choice(_FUNCTION_WORDS)
                if rng.random() < 0.35
                else "".join(rng.choices(_SYLLABLES, k=3))
            )
            for _ in range(sentence_length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= sentence_length
    return "".join(sentences).strip()


def make_junk_text(seed: int, num_words: int = 120) -> str:
    """Generate low-quality text: symbol-heavy, menu-like, all caps or repetitive, depending on the seed."""
    words = re.findall(r"\w+", prose(seed, num_words).lower())
    return [
        " ".join(word + "#$%"[len(word) % 3] * 3 for word in words),
        " | ".join(word for word in words if len(word) > 3),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[: num_words // 20] for _ in range(20)),
    ][seed % 4]


def make_toxic_text(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = split_words(prose(seed))
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


# Covers null, empty, blank and very long texts, unusual characters, ties, duplicate rows, and null and duplicate ids.
EDGE_CASE_ROWS = [
    (5, None),
    (3, ""),
    (4, " \t\n\x0b\x0c\r"),
    (-7, "One"),
    (2**63 - 1, "two  WORDS\r\n"),
    (
        8,
        "İ. ΑΣ, é ﬁ ǅ J\u030c 漢字 🙂 a b c\x85d\x1ce\x00f it's 12,5 <|endoftext|><|ENDOFTEXT|> x</w>",
    ),
    (9, prose(1, 60_000)),
    (10, "a" * 30_000),
    (11, "same line\nsame line\n\nsame line\r\n" + "to and fro we go " * 6),
    (12, prose(2)),
    (12, prose(2)),
    (12, prose(3)),
    (13, prose(2)),
    (None, prose(2)),
    (None, prose(4)),
    (None, None),
]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, adding a null ``lang`` column and all ``CLASHING_COLUMNS``."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        num_partitions
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with :func:`sort_rows`."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
