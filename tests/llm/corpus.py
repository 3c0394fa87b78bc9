"""Small synthetic text corpora for tests."""

import random
import re
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.session import create_local_df

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = """
    key document group rank size taken target kept host content digest salt hash first last spans
    node parent block weight score label fold statistics partition epoch copies new_text payload
    removed_lines refers_to message part prompt usable count _salt _maybe _listed a.b""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate `num_words` random words. Different seeds give non-overlapping word sequences."""
    rng = random.Random(str(seed))
    word_lengths = rng.choices(range(3, 9), k=num_words)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=length)) for length in word_lengths
    )


def generate_paragraphs(seed: object, num_lines: int, words_per_line: int = 12) -> str:
    return "\n".join(
        generate_text((seed, line_no), words_per_line) + "."
        for line_no in range(num_lines)
    )


# (doc_id, text, source) rows covering nulls, empty and very long texts, and duplicate rows and IDs.
EDGE_CASE_DOCUMENTS = [
    (9001, None, "odd"),
    (9002, "", "odd"),
    (9003, " \t\r\n\x0b\x0c", None),
    (9004, "one", None),
    (
        9005,
        "É\N{NO-BREAK SPACE}é \N{GRINNING FACE}\x00 \x1c z\N{LINE SEPARATOR}z\x85",
        "ödd",
    ),
    (9006, generate_paragraphs("very long", 5000), "odd"),
    (9007, "x" * 100_000, "odd"),
    (9008, generate_paragraphs("repeated row", 6), "odd"),
    (9008, generate_paragraphs("repeated row", 6), "odd"),
    (9009, generate_paragraphs("repeated id", 6), "odd"),
    (9009, generate_paragraphs("repeated id, other text", 6), None),
    (None, generate_paragraphs("no id", 6), "odd"),
    (None, generate_paragraphs("no id either", 6), "odd"),
    (None, None, None),
    (-5, generate_paragraphs("negative id", 6), ""),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Repartition into three partitions and add a literal column for each of `CLASHING_COLUMNS`."""
    return df.repartition(3).select(
        "*", *[F.lit(name).alias(name) for name in CLASHING_COLUMNS]
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, None, [*rest, "web"][0], len(text or ""))
        for doc_id, text, *rest in rows
    ]
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    return with_clashing_columns(create_local_df(spark, full_rows, schema))


def assert_columns_preserved(rows: list) -> None:
    """Assert that each row has the `documents` columns, with the extra column values unchanged."""
    assert rows
    for row in rows:
        assert list(row.asDict()) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CLASHING_COLUMNS,
        ]
        assert list(row[5:]) == CLASHING_COLUMNS
