"""Tag text with labels from keyword dictionaries."""

import json
import re
from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from advertmill.functions import ColumnOrName
from advertmill.functions.text import TAG_SEPARATOR, join_tags, words
from advertmill.operators.sizing import can_broadcast
from advertmill.operators.skew import salted_lookup_join
from advertmill.scratch import checkpoint

SKILL = "Skill"
PROGRAMMING = "Programming"
QUALIFICATION = "Qualification"
STANDARD_COLUMNS = {
    SKILL: "skill",
    PROGRAMMING: "programming",
    QUALIFICATION: "qualification",
}

MAX_INLINE_ENTRIES = 5_000
MAX_DICTIONARIES = 1_000

_WORD_SALT_BUCKETS = 64


class Dictionaries:
    """A lookup table of (dictionary, token, label) rows, where tokens are lowercase words.

    Up to `inline_limit` entries are inlined in the query plan, so tagging needs no shuffle.
    A larger table is joined instead, with the same result.
    """

    def __init__(self, entries: DataFrame, inline_limit: int = MAX_INLINE_ENTRIES):
        self.entries = entries.select("dictionary", "token", "label")
        self.inline_limit = inline_limit

    @cached_property
    def inline_entries(self) -> list[Row] | None:
        """All entries, or None if there are too many to inline."""
        head = self.entries.limit(self.inline_limit + 1).collect()
        return sorted(head) if len(head) <= self.inline_limit else None

    @cached_property
    def columns(self) -> dict[str, str]:
        """Tag column names by dictionary: the three standard columns, then `<name>_tags`."""
        entries = self.inline_entries
        if entries is None:
            entries = (
                self.entries.select("dictionary").distinct().take(MAX_DICTIONARIES + 1)
            )
        names = {entry.dictionary for entry in entries}
        if len(names) > MAX_DICTIONARIES:
            raise ValueError(
                f"more than {MAX_DICTIONARIES} dictionaries, and each needs a column"
            )
        custom_names = sorted(names - STANDARD_COLUMNS.keys())
        return STANDARD_COLUMNS | {
            name: re.sub(r"\W+", "_", name.lower()) + "_tags" for name in custom_names
        }


def tag_all_dictionaries(
    df: DataFrame, dictionaries: Dictionaries, text: str = "job_description"
) -> DataFrame:
    """Add one column per dictionary with the labels whose tokens occur as words in the text.

    Labels are sorted and joined by ':'; '' means no match. Punctuation is removed before
    tokenizing, so 'K++' becomes 'k' and 'A/B' is a single word. To split on punctuation, normalize
    the text first.
    """
    return _match_words(df, words(text), dictionaries, dictionaries.columns)


def tag_keywords(
    df: DataFrame,
    dictionaries: Dictionaries,
    dictionary: str,
    text: str = "job_description",
    normalized: bool = False,
) -> DataFrame:
    """Add the tag column for one dictionary. Already `normalized` text is only split on spaces."""
    text_words = F.split(text, " ") if normalized else words(text)
    columns = {dictionary: dictionaries.columns[dictionary]}
    return _match_words(df, text_words, dictionaries, columns)


def match_keyword_tokens(
    df: DataFrame,
    dictionaries: Dictionaries,
    columns: Mapping[str, str],
    text: str = "job_description",
) -> DataFrame:
    """Add the matched tokens, rather than their labels, for each dictionary in `columns`.

    The text must be normalized and is split on spaces. Tokens are sorted and joined by a space.
    """
    return _match_words(df, F.split(text, " "), dictionaries, columns, "token", " ")


def explode_labels(
    df: DataFrame,
    dictionaries: Dictionaries,
    dictionary: str,
    text: str = "job_description",
) -> DataFrame:
    """Return one row per dictionary token found in the text, with its `label`.

    Unlike the tag columns, this needs no aggregation after a dictionary join, so it supports
    streaming. Hot keys cannot be counted in advance on a stream, so if the dictionary is too large
    to broadcast, every word is salted to prevent common words from skewing the join.
    """
    if dictionaries.inline_entries is None:
        entries_df = dictionaries.entries.where(F.col("dictionary") == dictionary).drop(
            "dictionary"
        )
        salted_df = df.withColumn(
            "_salt", F.pmod(F.hash(*df.columns), F.lit(_WORD_SALT_BUCKETS))
        )
        tokens_df = salted_df.withColumn(
            "token", F.explode(_distinct_words(words(text)))
        )
        if can_broadcast(entries_df):
            return tokens_df.join(F.broadcast(entries_df), "token").drop(
                "token", "_salt"
            )
        replicated_df = entries_df.withColumn(
            "_salt", F.expr(f"explode(sequence(0, {_WORD_SALT_BUCKETS - 1}))")
        )
        return tokens_df.join(replicated_df, ["token", "_salt"]).drop("token", "_salt")
    lookup = _build_token_lookup(dictionaries.inline_entries, [dictionary], "label")
    return df.withColumn(
        "label",
        F.explode(_map_tokens(_filter_known_tokens(words(text), lookup), lookup)),
    )


def _match_words(
    df: DataFrame,
    text_words: Column,
    dictionaries: Dictionaries,
    columns: Mapping[str, str],
    output_field: str = "label",
    separator: str = TAG_SEPARATOR,
) -> DataFrame:
    """Add each column in `columns` with the `output_field` of its dictionary's matching entries."""
    dictionaries_by_column = {
        column: [n for n in columns if columns[n] == column]
        for column in columns.values()
    }
    if dictionaries.inline_entries is None:
        matched_df = _match_by_join(
            df, text_words, dictionaries.entries, dictionaries_by_column, output_field
        )
        matches = {
            column: F.col(f"_matches.{column}") for column in dictionaries_by_column
        }
    else:
        entries = dictionaries.inline_entries
        lookups = {
            column: _build_token_lookup(entries, names, output_field)
            for column, names in dictionaries_by_column.items()
        }
        matched_df = df.withColumn(
            "_matches", _filter_known_tokens(text_words, set().union(*lookups.values()))
        )
        matches = {
            column: _map_tokens("_matches", lookup)
            for column, lookup in lookups.items()
        }
    tags = {column: join_tags(values, separator) for column, values in matches.items()}
    return matched_df.withColumns(tags).drop("_matches")


def _build_token_lookup(
    entries: list[Row], dictionary_names: list[str], output_field: str
) -> dict[str, list[str]]:
    lookup = {}
    for entry in entries:
        if entry.dictionary in dictionary_names and entry.token:
            lookup.setdefault(entry.token, []).append(entry[output_field])
    return lookup


def _filter_known_tokens(text_words: Column, tokens: Iterable[str]) -> Column:
    """Return the distinct words in `tokens`. `isin` uses a hash set, whereas map lookups are linear."""
    return F.array_distinct(
        F.filter(text_words, lambda word: word.isin(sorted(tokens)))
    )


def _map_tokens(tokens: ColumnOrName, lookup: dict[str, list[str]]) -> Column:
    lookup_map = F.from_json(F.lit(json.dumps(lookup)), "map<string, array<string>>")
    return F.flatten(
        F.transform(tokens, lambda token: F.coalesce(lookup_map[token], F.array()))
    )


def _distinct_words(text_words: Column) -> Column:
    return F.array_distinct(F.array_remove(text_words, ""))


def _match_by_join(
    df: DataFrame,
    text_words: Column,
    entries_df: DataFrame,
    dictionaries_by_column: Mapping[str, list[str]],
    output_field: str,
) -> DataFrame:
    """Add `_matches`, a struct with the values matched by each output column's dictionaries."""
    indexed_df = checkpoint(df.withColumn("_row_no", F.monotonically_increasing_id()))
    tokens_df = indexed_df.select(
        "_row_no", F.explode(_distinct_words(text_words)).alias("token")
    )
    aggregations = (
        F.collect_set(
            F.when(F.col("dictionary").isin(names), F.col(output_field))
        ).alias(column)
        for column, names in dictionaries_by_column.items()
    )
    matches_df = (
        salted_lookup_join(tokens_df, entries_df, "token", spread_by=["_row_no"])
        .where("dictionary IS NOT NULL")
        .groupBy("_row_no")
        .agg(F.struct(*aggregations).alias("_matches"))
    )
    return indexed_df.join(matches_df, "_row_no", "left").drop("_row_no")
