"""Token counting that skips BPE merging for most pre-tokens.

Most pre-tokens in a corpus are a single token. The vocabulary entries that encode to exactly one
token are precomputed before the job by running BPE on each entry. Tasks count those pre-tokens as 1
with a set lookup and run BPE only on the rest.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from advertmill.llm.batches import sanitize_text, with_arrow_columns
from advertmill.llm.vocabulary import TOKENIZER_SLICE_SIZE, Vocabulary, load_vocabulary


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, matching the tokenizers library with add_special_tokens=False.

    A special token inside a text counts as one token. Both counts are 0 for null and empty texts.
    Texts are never truncated and duplicate rows are kept. Existing columns with these names are
    overwritten.
    """
    counter = _load_counter(tokenizer_path)
    return with_arrow_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: (pc.binary_length(texts), counter.count(texts)),
        "n_bytes long, n_tokens long",
        TOKENIZER_SLICE_SIZE,
    )


class TokenCounter:
    """Counts tokens, skipping BPE for `whole_tokens`, the pre-tokens known to be a single token."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        is_single_token = vocabulary.encodes_to_itself() & vocabulary.ends_word
        self.whole_tokens = vocabulary.token_bytes.filter(is_single_token)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pretokens = self.vocabulary.pre_tokenizer.split(texts)
        needs_bpe = ~np.asarray(
            pc.is_in(pretokens.distinct.cast(pa.large_binary()), self.whole_tokens)
        )
        counts = np.ones(len(needs_bpe), np.int64)
        words = self.vocabulary.symbols(pretokens.distinct.filter(needs_bpe))
        counts[needs_bpe] = self.vocabulary.merge(words).lengths
        return pretokens.sums(counts[pretokens.values])


@cache
def _load_counter(path: str) -> TokenCounter:
    return TokenCounter(load_vocabulary(path))
