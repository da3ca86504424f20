"""Synthetic texts and pages for the tests. All words, hosts, insults and malformed markup here are fictional."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_dataframe

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta vé wi xo zü".split()
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\n\x0b\x0c\r",
        "a",
        "  two  spaces ",
        "\n\n a\n \nb \n",
        "x y z\x85\x1c",
    ),
    *(
        "it's I'LL 're ''s !'t",
        "1,234.5e-6x",
        "<|endoftext|> a  <|endoftext|><|endoftext",
        "<s></s><unk><0x41>",
    ),
    *(
        "ÉCOLE École é İ ß",
        "\x00\x7f",
        "日本語のテキスト、中文。",
        "\U0001f600 ½²٣ \U0002ebf0\U000e0001",
    ),
]
# Names the operators use for intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "id digest rank row count leaf tokens stop node key_hash bitmap lost_id dropout_key guide row_no a.b".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text of random nonsense words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of the texts, with sequential document IDs starting at 0."""
    return make_dataframe(spark, enumerate(texts), DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with those an operator uses."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    """Assert that `rows` is non-empty and the columns added by `with_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
