"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import get_test_data_dir, create_df, read_input_rows

DOCUMENT_SCHEMA = "doc_id long, text string"

_FUNCTION_WORDS = "the of and to in that is was".split()
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ré si tö".split()


def generate_prose(seed: int, num_words: int = 200) -> str:
    """Generate sentences that mix synthetic words with common function words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=3)) + rng.choice(
            [""] * 12 + [",", "."]
        )

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def generate_random_texts(
    fragments: list[str], count: int, max_fragments: int = 12
) -> list[str]:
    """Generate `count` texts, each joining fewer than `max_fragments` random fragments."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "twice the same",
    "twice the same",
    "nul\0byte é é İ ΣΑΣ 漢字 😀  end\n",
    "x" * 20_000,
    generate_prose(0, 400_000),
]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples for several columns, sorted by `doc_id`."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


def get_sample_data_dir() -> str:
    return get_test_data_dir("sf0.01")


def load_sample_texts() -> list[str]:
    """Load the sample document texts, sorted by `doc_id`."""
    rows = read_input_rows(get_sample_data_dir(), "documents")
    return [row["text"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def load_sample_labels() -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in read_input_rows(get_sample_data_dir(), "labels")
    }
